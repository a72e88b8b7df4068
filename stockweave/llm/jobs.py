"""The text jobs over whole tables: each takes (spark, base), the folder holding ``<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockweave.llm import alignment, bytebpe, language, leaks, maxscore, neardup, packing, pagetext, quality, repeats, toxicity


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs, and the one of each group to keep."""
    return neardup.near_duplicates(table(spark, base, "documents"), width=2, percent=80)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's tokens placed in as few 2048-token training sequences as can be found."""
    return packing.pack(table(spark, base, "documents"), tokenizer_file(), size=2048, closing=0)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page, without menus, notices, adverts and comments."""
    return pagetext.extract(table(spark, base, "pages"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """For every twentieth vector, the 20 vectors of the whole table with the highest inner product."""
    vectors = table(spark, base, "embeddings")
    return maxscore.top_k(vectors.where("vec_id % 20 = 0"), vectors, k=20, scale=64.0)


def text_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, told by models of the four fifths that are not held out."""
    docs = table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return language.identify(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "cross_entropy", "accepted")


def text_quality(spark: SparkSession, base: str) -> DataFrame:
    """How likely every document is good text, learned from three quarters of the labels."""
    docs, held_out = table(spark, base, "documents"), F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = quality.quality_scores(docs, docs.where(~held_out), table(spark, base, "labels"))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def text_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """How likely every document is toxic, and its toxic passages, learned from four fifths of the labels."""
    docs, held_out = table(spark, base, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = toxicity.toxicity(docs.select("doc_id", "text"), docs.where(~held_out), table(spark, base, "labels"))
    return scores.select("row.doc_id", "score", "passages").select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def texts_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that stand elsewhere too, and its digest.

    The digest is over the remaining bytes; in ``text``, a character that a cut went through shows as a replacement sign."""
    left = repeats.without_repeats(table(spark, base, "documents").select("doc_id", "text"), length=400)
    return left.select("row.doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                       F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def leaked_items(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item that a document holds, word for word or edited, and where it stands."""
    found = leaks.leaks(table(spark, base, "documents").select("doc_id", "text"), table(spark, base, "benchmark"))
    return found.where("size(leaks) > 0").select("row.doc_id", F.inline("leaks"))


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """How many tokens every document has, and whether it fits a context of 1024 tokens."""
    return bytebpe.count_tokens(table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"), limit=1024)


def aligned_tokens(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two vocabularies stand for each other in every document: counts, a digest of
    the groups, and how usual the document's links are in the whole corpus."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = alignment.align(table(spark, base, "documents"), *files).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), digest.alias("groups_sha256"), "links")
    return alignment.with_link_counts(aligned)
