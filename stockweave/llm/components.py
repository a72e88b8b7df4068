"""Connected components of a link table, by alternating star contractions on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockweave.llm.text import stored


def _stars(links: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours onto its smallest neighbour (or itself)."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _contract(links: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours onto the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node each linked node can reach, itself included.

    ``links`` has two id columns; direction, repeated links and self links do not matter, links
    with a null end count for nothing. A node without links has no row. Work per round is linear in
    the links, a node with very many links is reduced by partial aggregation, and the number of
    rounds grows with the logarithm of the longest chain. Nothing is gathered on one machine."""
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b")
    links = stored(links.distinct(), "links")
    while True:
        links = stored(_contract(_stars(links).distinct()), "links")
        parents = links.groupBy("a").agg(F.count("*").alias("n"))
        roots = links.select(F.col("b").alias("a")).distinct()
        open_ = parents.join(roots.withColumn("root", F.lit(True)), "a", "left").where("n > 1 or root")
        if open_.isEmpty():
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
