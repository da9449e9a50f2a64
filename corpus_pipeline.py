"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on everything the stage
before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattspread.llm.common import stored, table
from wattspread.llm.line_dedup import dedup_lines
from wattspread.llm.minhash import near_duplicates
from wattspread.llm.packing import pack
from wattspread.llm.quality_model import quality_model
from wattspread.llm.substring_dedup import remove_repeated_passages


def _apart(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but the id and text in one, ``others``, so that no name clashes with an operator's own."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", (F.struct(*others) if others else F.lit(0)).alias("others"))


def _restored(result: DataFrame, docs: DataFrame) -> DataFrame:
    """``result`` of an operator on ``_apart(docs)`` with the columns of ``docs``; a count of characters follows a new text."""
    def column(name: str):
        if name == "n_chars":
            return F.char_length("text").cast(docs.schema[name].dataType).alias(name)
        return F.col(name) if name in ("doc_id", "text") else F.col("others")[name].alias(name)
    return result.select(*map(column, docs.columns))


CARRIED = ("doc_id", "text", "others")
# Whether a text has a word.
WORD = r"text rlike '[^\\x20\\x09-\\x0D]'"


def drop_bad_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    return _restored(quality_model(_apart(docs), carry=CARRIED).where("kept"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that later documents repeat; those left without a word go."""
    return _restored(dedup_lines(_apart(docs), carry=CARRIED).where(WORD), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates; rows that repeat its id stay with it."""
    return docs.join(near_duplicates(docs.select("doc_id", "text")).where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that occur elsewhere; those left without a word go."""
    return _restored(remove_repeated_passages(_apart(docs), carry=CARRIED).where(WORD), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 4,096 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality model", drop_bad_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written and read again before the next."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
