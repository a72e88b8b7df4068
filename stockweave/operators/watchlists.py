"""User watchlists: pruning deleted users, adding entries, and joining the current quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockweave.operators.reports import freshness

WATCHLIST_COLUMNS = ["id", "user_id", "symbol", "created_at"]


def prune_watchlists(watchlists: DataFrame, deleted_users: DataFrame) -> DataFrame:
    """Entries of users that still exist; anonymous (NULL user) entries stay."""
    gone = deleted_users.select("user_id").where(F.col("user_id").isNotNull())
    return watchlists.join(gone, "user_id", "left_anti").select(*WATCHLIST_COLUMNS)


def entry_id(user_id: Column, symbol: Column, as_of: Column, copy: Column) -> Column:
    """A UUID-shaped id derived from the entry itself (name-based, version 5 layout).

    Unlike a random id, it is the same when a lost task is recomputed, so a retried or
    re-read result never disagrees with itself. ``copy`` tells repeated anonymous entries apart."""
    h = F.sha2(F.concat_ws("\x1f", F.coalesce(user_id, F.lit("")), symbol, as_of.cast("string"),
                           copy.cast("string")), 256)
    variant = F.substring(F.lower(F.hex(F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4 + 8)), -1, 1)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("5"), F.substring(h, 14, 3)),
                       F.concat(variant, F.substring(h, 18, 3)), F.substring(h, 21, 12))


def add_watchlist_entries(watchlists: DataFrame, entries: DataFrame, as_of) -> DataFrame:
    """Watchlists plus one new row per listed (user, symbol) pair the user lacks; anonymous
    pairs never conflict and are all added. New rows get an id derived from the entry and
    ``created_at = as_of``.

    Repeated anonymous requests for a symbol are counted (a map-side combined aggregation)
    and numbered on from those already stored with the same stamp, so their ids differ without
    ordering rows inside a group."""
    stamp = F.lit(as_of).cast("timestamp")
    named = entries.where(F.col("user_id").isNotNull()).select("user_id", "symbol").distinct()
    new_named = named.join(watchlists.select("user_id", "symbol").where(F.col("user_id").isNotNull()),
                           ["user_id", "symbol"], "left_anti").withColumn("_copy", F.lit(1))
    stored = watchlists.where(F.col("user_id").isNull() & (F.col("created_at") == stamp)).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("_old"))
    anonymous = (entries.where(F.col("user_id").isNull()).groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
                 .join(stored, "symbol", "left").withColumn("_old", F.coalesce("_old", F.lit(0)))
                 .select(F.lit(None).cast("string").alias("user_id"), "symbol",
                         F.explode(F.sequence((F.col("_old") + 1).cast("int"), (F.col("_old") + F.col("_n")).cast("int"))).alias("_copy")))
    added = new_named.unionByName(anonymous).select(
        entry_id(F.col("user_id"), F.col("symbol"), stamp, F.col("_copy")).alias("id"),
        "user_id", "symbol", stamp.alias("created_at"))
    return watchlists.select(*WATCHLIST_COLUMNS).unionByName(added)


def watched_snapshot(watchlists: DataFrame, deleted_users: DataFrame, stocks: DataFrame, as_of) -> DataFrame:
    """Each live user's watched symbols with the current quote and its freshness.

    Popular symbols are watched by many users; the join is left to adaptive execution, which
    splits a skewed symbol's partition (or broadcasts the snapshot when it is small)."""
    live = prune_watchlists(watchlists, deleted_users).where(F.col("user_id").isNotNull())
    quotes = stocks.select("symbol", "price", "change_percent", "volume", "updated_at",
                           F.lit(True).alias("_quoted"))
    joined = live.join(quotes, "symbol", "left")
    fresh = F.when(F.col("_quoted"), freshness(F.col("updated_at"), as_of))
    return joined.select("id", "user_id", "symbol", "price", "change_percent", "volume", "updated_at",
                         fresh.alias("freshness"))


def stale_watchlists(watchlists: DataFrame, deleted_users: DataFrame, stocks: DataFrame, as_of) -> DataFrame:
    """Per live user: symbols watched, and how many of them have a fresh, stale, very stale or
    no stored quote; ``needs_refresh`` counts those without a fresh quote.

    Freshness follows the snapshot's labels (fresh under 5 minutes, stale under 1 hour). A
    symbol listed twice by one user counts once. Each symbol's label is computed once on the
    snapshot and joined to the (user, symbol) pairs; a popular symbol's skewed partition is
    split by adaptive execution, and the per-user counts combine map-side."""
    live = prune_watchlists(watchlists, deleted_users).where(F.col("user_id").isNotNull())
    pairs = live.select("user_id", "symbol").where(F.col("symbol").isNotNull()).distinct()
    labels = stocks.select("symbol", freshness(F.col("updated_at"), as_of).alias("_label"))
    label = F.coalesce(F.col("_label"), F.lit("unquoted"))
    counts = pairs.join(labels, "symbol", "left").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("watched"),
        *[F.count_if(label == F.lit(k)).alias(k) for k in ("fresh", "stale", "very_stale", "unquoted")])
    return counts.select("user_id", "watched", "fresh", "stale", "very_stale", "unquoted",
                         (F.col("watched") - F.col("fresh")).alias("needs_refresh"))
