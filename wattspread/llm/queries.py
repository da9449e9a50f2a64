"""Corpus jobs over a folder of tables, each taking (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattspread.llm import byte_bpe
from wattspread.llm.common import table
from wattspread.llm.filter_audit import filter_interactions
from wattspread.llm.licences import find_licences
from wattspread.llm.line_dedup import dedup_lines
from wattspread.llm.line_frequency import line_frequency_rules
from wattspread.llm.multi_index import similar_vectors
from wattspread.llm.piece_lattice import decode, encode_nbest
from wattspread.llm.quality_model import quality_model
from wattspread.llm.site_templates import extract_main_text
from wattspread.llm.substring_dedup import remove_repeated_passages


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have enough text left without the lines that recur on their source."""
    verdicts, _ = line_frequency_rules(table(spark, tables_dir, "documents"))
    return verdicts


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the longer lines that three or more of them share, as a digest of the text left."""
    return dedup_lines(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without passages of 35 or more words that occur elsewhere, as a digest of the words left."""
    words = F.trim(F.regexp_replace("text", r"[ \x09-\x0D]+", " "))
    return remove_repeated_passages(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def similar_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.95 or more, whatever their labels."""
    return similar_vectors(table(spark, tables_dir, "embeddings"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, without what its site repeats around it."""
    return extract_main_text(table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that documents state, by their sentences."""
    return find_licences(table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from overlapping heuristics without labels."""
    return quality_model(table(spark, tables_dir, "documents"))


def nbest_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best segmentations of every document into vocabulary pieces, and a digest of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_nbest(table(spark, tables_dir, "documents"), path, 5)
    return decode(encoded, path).select(
        "doc_id", "rank", "score", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
        F.crc32("ids").alias("ids_crc32"), F.sha2("text", 256).alias("text_sha256"))


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, alone, after each other and in every order."""
    return filter_interactions(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The byte-level BPE ids of every document and the text they decode to, as digests."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_bpe.decode(byte_bpe.encode(table(spark, tables_dir, "documents"), path), path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))
