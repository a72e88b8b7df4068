"""Values of earlier and later rows of the same key, without one task per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of a chunk in the first order column's unit; no task sorts more of one key than a chunk holds.
CHUNK = 1 << 20


def nearest(rows: DataFrame, key: str, order: list[str], value: Column, name: str, later: bool = False, own: bool = False,
            chunk: int = CHUNK) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` before each row of its key in ``order``, or the next one after it
    (``later``). ``own`` lets a row's own value count.

    The first order column is a number. Rows are sorted within chunks of it; what a chunk passes on is one
    row per key and chunk, so a key that holds a large share of the table spreads over many tasks."""
    rows = rows.withColumns({"_value": value, "_chunk": F.floor(F.col(order[0]) / chunk)})

    def sort(columns):
        return [F.desc(c) if later else F.asc(c) for c in columns]

    near = Window.partitionBy(key, "_chunk").orderBy(*sort(order)).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    edge = F.when(F.col("_value").isNotNull(), F.struct(*order))
    chunks = rows.groupBy(key, "_chunk").agg((F.min_by if later else F.max_by)("_value", edge).alias("_edge"))
    far = Window.partitionBy(key).orderBy(*sort(["_chunk"])).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(key, "_chunk", F.last("_edge", ignorenulls=True).over(far).alias("_far"))
    found = rows.withColumn("_near", F.last("_value", ignorenulls=True).over(near)).join(chunks, [key, "_chunk"])
    return found.withColumn(name, F.coalesce("_near", "_far")).drop("_value", "_chunk", "_near", "_far")
