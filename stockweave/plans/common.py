"""Shared job plumbing: table access, defaults and writing results to fresh locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockweave.session import new_output_dir, prepare
from stockweave.sources.tables import Tables

# The instant the stored snapshot describes; jobs that judge freshness or stamp writes use it
# unless the caller passes another ``as_of``.
DEFAULT_AS_OF = "2024-03-28 19:30:00"


def tables(spark: SparkSession, base: str) -> Tables:
    prepare(spark)
    return Tables(spark, base)


def write_new(df: DataFrame, spark: SparkSession, kind: str, partition_by: str | None = None) -> DataFrame:
    """Write a result to a never-used folder under the checkpoint root and read it back.

    Writing to a new folder (never over the input) keeps the previous copy readable until the
    new one is complete, and makes a retried job harmless."""
    path = new_output_dir(spark, kind)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def latest_run(responses: DataFrame, prefix: str, provider: str | None = None) -> str | None:
    """The run (by ``run_id`` prefix) whose first response landed last: one bounded row."""
    runs = responses.where(F.col("run_id").startswith(prefix))
    if provider:
        runs = runs.where(F.col("provider") == provider)
    row = runs.groupBy("run_id").agg(F.min("seq").alias("first")).orderBy(F.col("first").desc()).first()
    return None if row is None else row["run_id"]


def run_responses(responses: DataFrame, run_id: str | None) -> DataFrame:
    """The responses of one run; none if there is no such run."""
    return responses.where(F.col("run_id") == F.lit(run_id).cast("string"))
