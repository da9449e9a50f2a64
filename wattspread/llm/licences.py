"""Licence recognition by sentences, in DataFrame functions only.

Sentences are normalised and looked up among known licence sentences.  What a
document holds of them, in order, is matched against ordered licence rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattspread.llm.common import session
from wattspread.llm.licence_rules import REPLACES, rules

# Every rule has a sentence with one of these, so other documents need not be split.
STEMS = "(?i)licen[cs]e|permission|copyright|warrant|redistribut|rights reserved|public domain|copy|(released|distributed|available|published) under"
# Sentences end at these marks before a blank, and at ends of lines.
ENDS = r"(?<=[.;:!?])[ \t\r\x0B\f]+|\n+"


def normalised(sentence: Column) -> Column:
    """Letters a-z and digits in lower case, with one space between words."""
    return F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))


def _sentences(text: str | Column) -> Column:
    # "GPL-2.0+" is short for "GPL-2.0-or-later".
    text = F.regexp_replace(text, r"(?<=[0-9])\+", " or later")
    return F.filter(F.transform(F.split(text, ENDS), normalised), lambda s: s != "")


def find_licences(docs: DataFrame) -> DataFrame:
    """The licences that documents state: ``doc_id``, ``licence``, ``first_sentence``, ``last_sentence``, ``n_sentences``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A rule
    matches if its sentences occur in order, with others between them or not.
    Each text is read twice, with line ends as sentence ends and with single
    line ends as blanks (wrapped licence texts); sentence numbers are those of
    the reading that matched, the first one if both do.  Documents without a
    licence, null and empty texts give no row; rows that repeat a ``doc_id``
    are read as one document.
    """
    spark = session(docs)
    known = spark.createDataFrame([(i, licence, n, len(sentences), s) for i, (licence, sentences) in enumerate(rules())
                                   for n, s in enumerate(sentences)],
                                  "rule int, licence string, place int, places int, text string")
    # A rule's sentence with a colon or the like inside is several sentences in a text, side by side.
    known = known.withColumn("parts", _sentences("text")).select(
        "rule", "licence", "place", "places", F.size("parts").alias("parts"), F.posexplode("parts").alias("part", "sentence"))
    # The rules are a fixed list, so the table is small whatever the corpus.
    known = F.broadcast(known)
    unwrapped = F.regexp_replace("text", r"(?<!\n)\r?\n(?!\r?\n)", " ")
    likely = docs.select("doc_id", "text").where(F.col("text").rlike(STEMS))
    readings = likely.select("doc_id", F.explode(F.array(
        F.struct(F.lit(0).alias("reading"), _sentences(F.col("text")).alias("s")),
        F.struct(F.lit(1).alias("reading"), _sentences(unwrapped).alias("s")))).alias("r"))
    held = readings.select("doc_id", "r.reading", F.posexplode("r.s").alias("at", "sentence")).join(known, "sentence")
    whole = held.groupBy("doc_id", "reading", "rule", "licence", "places", "place", "parts", (F.col("at") - F.col("part")).alias("at")).agg(
        F.size(F.collect_set("part")).alias("found")).where("found = parts")
    # Step through the sentences found, in order, always waiting for the rule's next one.
    start = F.struct(F.lit(0).alias("next"), F.lit(-1).alias("first"), F.lit(-1).alias("last"), F.lit(0).alias("size"))

    def step(state: Column, hit: Column) -> Column:
        take = (hit["place"] == state["next"]) & (hit["at"] > state["last"])
        return F.when(take, F.struct(
            (state["next"] + 1).alias("next"), F.when(state["next"] == 0, hit["at"]).otherwise(state["first"]).alias("first"),
            (hit["at"] + hit["parts"] - 1).alias("last"), (state["size"] + hit["parts"]).alias("size"))).otherwise(state)

    matched = whole.groupBy("doc_id", "reading", "rule", "licence", "places").agg(
        F.array_sort(F.collect_list(F.struct("at", "place", "parts"))).alias("hits")).select(
        "doc_id", "reading", "licence", "places", F.aggregate("hits", start, step).alias("m")).where("m.next = places")
    best = matched.groupBy("doc_id", "licence").agg(F.min(F.struct(
        "reading", (-F.col("m.size")).alias("size"), F.col("m.first").alias("first"), F.col("m.last").alias("last"))).alias("b"))
    # A document's licences, at most one entry for each known licence, decide together which of them stand.
    replaced = F.create_map(*[F.lit(x) for pair in REPLACES.items() for x in pair])
    stated = best.groupBy("doc_id").agg(F.collect_list(F.struct("licence", "b")).alias("all")).select(
        "doc_id", "all", F.transform("all", lambda x: replaced[x["licence"]]).alias("gone"))
    return stated.select("doc_id", "gone", F.explode("all").alias("x")).where(
        ~F.coalesce(F.array_contains("gone", F.col("x.licence")), F.lit(False))).select(
        "doc_id", "x.licence", F.col("x.b.first").alias("first_sentence"), F.col("x.b.last").alias("last_sentence"),
        (-F.col("x.b.size")).alias("n_sentences"))
