"""Read-side reports over the snapshot: freshness, statistics, movers and symbol lists."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockweave.operators.ranking import global_rank, number_rows, top_k

FRESH_SECONDS = 300
STALE_SECONDS = 3600


def age_seconds(updated_at, as_of) -> "F.Column":
    """Age of a stamp at ``as_of`` in (fractional) seconds; negative for future stamps."""
    return (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(updated_at)) / F.lit(1e6)


def freshness(updated_at, as_of) -> "F.Column":
    """fresh under 5 minutes, stale under 1 hour, otherwise (and NULL) very_stale."""
    age = age_seconds(updated_at, as_of)
    return (F.when(updated_at.isNull(), F.lit("very_stale"))
            .when(age < FRESH_SECONDS, F.lit("fresh"))
            .when(age < STALE_SECONDS, F.lit("stale"))
            .otherwise(F.lit("very_stale")))


def active_stocks(stocks: DataFrame, as_of) -> DataFrame:
    """Quotes with a volume, labelled by freshness, ranked by volume descending.

    The full ranking is numbered with :func:`global_rank`, so the sort spreads over the
    cluster instead of landing in one task."""
    rows = stocks.where(F.col("volume").isNotNull()).select(
        "symbol", "volume", "updated_at", freshness(F.col("updated_at"), as_of).alias("freshness"))
    ranked = global_rank(rows, [F.col("volume").desc(), F.col("symbol").asc()], "rank")
    return ranked.select(F.col("rank").cast("bigint"), "symbol", "volume", "updated_at", "freshness")


def update_stats(stocks: DataFrame, as_of) -> DataFrame:
    """One row of snapshot statistics; counts add up to the total, empty input gives zeros."""
    cutoff = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {FRESH_SECONDS} SECONDS")
    u = F.col("updated_at")
    return stocks.agg(
        F.count(F.lit(1)).alias("total_stocks"),
        F.count_if(u > cutoff).alias("fresh_stocks"),
        F.count_if(u <= cutoff).alias("stale_stocks"),
        F.count_if(u.isNull()).alias("never_updated"),
        F.avg("price").alias("avg_price"),
        F.sum("volume").cast("bigint").alias("total_volume"),
        F.max(u).alias("last_update"),
    )


def watchlist_symbols(watchlists: DataFrame, limit: int = 100) -> DataFrame:
    """Distinct watched symbols, most recently added first (partial aggregation per symbol
    absorbs popular symbols before the shuffle)."""
    per_symbol = watchlists.groupBy("symbol").agg(F.max("created_at").alias("last_added"))
    ranked = top_k(per_symbol, [F.col("last_added").desc_nulls_last(), F.col("symbol").asc()], limit)
    return ranked.select("rank", "symbol", "last_added")


def new_symbols(tickers: DataFrame, stocks: DataFrame, limit: int = 100) -> DataFrame:
    """Listed symbols without a stored quote, first ``limit`` in binary order."""
    missing = tickers.select("symbol").where(F.col("symbol").isNotNull()).join(
        stocks.select("symbol"), "symbol", "left_anti")
    return top_k(missing, [F.col("symbol").asc()], limit).select("rank", "symbol")


def top_volume(stocks: DataFrame, k: int = 50) -> DataFrame:
    rows = stocks.where(F.col("volume").isNotNull())
    return top_k(rows, [F.col("volume").desc(), F.col("symbol").asc()], k).select("rank", "symbol", "volume")


def _with_change(stocks: DataFrame) -> DataFrame:
    c = F.col("change_percent")
    return stocks.where(c.isNotNull() & ~F.isnan(c))


def top_gainers(stocks: DataFrame, k: int = 30) -> DataFrame:
    return top_k(_with_change(stocks), [F.col("change_percent").desc(), F.col("symbol").asc()], k).select(
        "rank", "symbol", "change_percent")


def top_losers(stocks: DataFrame, k: int = 20) -> DataFrame:
    return top_k(_with_change(stocks), [F.col("change_percent").asc(), F.col("symbol").asc()], k).select(
        "rank", "symbol", "change_percent")


TOP_MOVERS_COLUMNS = ["rank", "symbol", "name", "price", "change_percent", "volume", "market_cap",
                      "relative_volume", "updated_at"]


def top_movers(stocks: DataFrame, k: int = 100) -> DataFrame:
    """Largest absolute changes among quotes with change, volume and price; ties by symbol."""
    rows = _with_change(stocks).where(F.col("volume").isNotNull() & F.col("price").isNotNull())
    return top_k(rows, [F.abs("change_percent").desc(), F.col("symbol").asc()], k).select(*TOP_MOVERS_COLUMNS)


def universe_page(tickers: DataFrame, limit: int = 1000, offset: int = 0) -> DataFrame:
    """Positions ``offset`` to ``offset + limit - 1`` of the universe in symbol order; empty
    symbols are dropped after slicing. ``pos`` is the position in the full order."""
    order = [F.col("symbol").asc()]
    sliced = tickers.select("symbol").orderBy(*order).offset(offset).limit(limit)
    numbered = number_rows(sliced, order, "pos", start=offset, dtype="bigint")
    return numbered.where(F.col("symbol") != "").select("pos", "symbol")


def delta_symbols(stocks: DataFrame, n: int = 100) -> DataFrame:
    """Top volume, gainers and losers (half, three tenths and a fifth of ``n``) merged in
    first-seen order; overlaps are not refilled."""
    parts = [
        top_volume(stocks, math.floor(0.5 * n)).select(F.lit(0).alias("b"), "rank", "symbol"),
        top_gainers(stocks, math.floor(0.3 * n)).select(F.lit(1).alias("b"), "rank", "symbol"),
        top_losers(stocks, math.floor(0.2 * n)).select(F.lit(2).alias("b"), "rank", "symbol"),
    ]
    tagged = parts[0].unionByName(parts[1]).unionByName(parts[2])
    first = tagged.groupBy("symbol").agg(F.min(F.struct("b", "rank")).alias("f"))
    labelled = first.select("symbol", F.col("f.b").alias("b"), F.col("f.rank").alias("r"))
    numbered = number_rows(labelled, [F.col("b"), F.col("r")], "pos", start=0)
    bucket = F.when(F.col("b") == 0, "volume").when(F.col("b") == 1, "gainers").otherwise("losers")
    return numbered.select("pos", "symbol", bucket.alias("bucket"))
