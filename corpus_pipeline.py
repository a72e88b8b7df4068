"""From raw documents to training sequences: reject toxic text, drop near copies, cut repeated passages,
reject documents with benchmark items, and pack the rest into sequences.

Each stage takes (spark, docs, base), works on all that its predecessor kept, and returns a DataFrame with
the columns of the documents table; the last returns the packed pieces. ``run`` writes what a stage
returns as Parquet to the shared checkpoint folder and reads it back for the next.

Every stage keeps rows with a null or empty text and rows without an id, treats rows that repeat an id as
documents of their own, passes other columns through, whatever their names, and gives an empty table for an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockweave.llm import jobs, leaks, neardup, packing, repeats, toxicity
from stockweave.llm.text import stored

# Shortest repeated string that is cut, in bytes: passages of fifty words are longer in any language
# written with spaces.
PASSAGE_BYTES = 200
# The replacement sign, and two code points that are no characters and stand for it for a moment.
REPLACED, ASIDE = "\ufffd", "\ufdd0\ufdd1"


def reject_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    scored = toxicity.toxicity(docs, docs, jobs.table(spark, base, "labels"))
    return scored.where("score < 0.5").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of every group that shares 80 % of its five-word shingles.

    Rows are numbered first, so that rows that repeat an id, or have none, are told apart."""
    held = stored(docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*docs.columns).alias("row")), "documents")
    groups = neardup.near_duplicates(held.select(F.col("number").alias("doc_id"), "row.text"), width=5, percent=80)
    copies = groups.where("not kept").select(F.col("doc_id").alias("number"))
    return held.join(copies, "number", "left_anti").select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the passages that stand elsewhere too; characters cut in half go with them.

    A null text becomes an empty one."""
    left = repeats.without_repeats(docs, length=PASSAGE_BYTES)
    # Halves of characters turn into replacement signs, so those that the text itself has step aside.
    own = F.replace(F.col("kept").cast("string"), F.lit(REPLACED), F.lit(ASIDE))
    whole = F.replace(F.replace(F.make_valid_utf8(own), F.lit(REPLACED), F.lit("")), F.lit(ASIDE), F.lit(REPLACED))
    text = F.when(F.size("spans") == 0, F.col("kept").cast("string")).otherwise(whole)
    fields = {"text": text, "n_chars": F.length(text).cast("long")}
    return left.select(*(fields[c].alias(c) if c in fields else F.col(f"row.`{c}`") for c in docs.columns))


def reject_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no benchmark item, word for word or edited."""
    return leaks.leaks(docs, jobs.table(spark, base, "benchmark")).where("size(leaks) = 0").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The tokens of all documents, placed in training sequences."""
    return packing.pack(docs, jobs.tokenizer_file(), size=2048, closing=0)


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", reject_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = jobs.table(spark, base, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base), "pipeline")
    return docs
