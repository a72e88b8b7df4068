"""Ordered top-k helpers: a total order ending in the symbol, and ranks from 1."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockweave.session import new_output_dir


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a k-row merge
    (``TakeOrderedAndProject``), so no full sort or shuffle of the input happens; the rank is
    then numbered over at most ``k`` rows.
    """
    limited = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return limited.withColumn(rank_col, F.row_number().over(w).cast("int"))


def number_rows(df: DataFrame, order: list[Column], name: str, start: int = 1, dtype: str = "int") -> DataFrame:
    """Number the rows of a small, already bounded result in ``order``."""
    w = Window.orderBy(*order)
    return df.withColumn(name, (F.row_number().over(w) - 1 + start).cast(dtype))


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", start: int = 1) -> DataFrame:
    """Number every row of ``df`` in a total ``order`` without pulling it into one task.

    The rows are range-partitioned and sorted by Spark; each row's position inside its sorted
    partition comes from ``monotonically_increasing_id`` (partition id in the upper bits, the
    row's index in the lower 33), and each partition's starting offset from a per-partition
    count. Only the per-partition counts (one row per partition) are combined in one place.
    The sorted rows are written once and read back, so that the counts and the ranks see the same
    partitions. ``order`` should be total (end in a unique column), or tied rows rank by chance.
    """
    spark, path = df.sparkSession, new_output_dir(df.sparkSession, "ranks")
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_pid", F.shiftright("_mid", 33))
    ordered.write.parquet(path)
    ordered = spark.read.schema(ordered.schema).parquet(path)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    ranked = ordered.join(offsets, "_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), 33)
    return ranked.withColumn(name, F.col("_offset") + local + F.lit(start)).drop("_mid", "_pid", "_offset")
