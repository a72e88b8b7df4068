"""Watchlist jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockweave.operators import reports as Rp
from stockweave.operators import watchlists as W
from stockweave.plans.common import DEFAULT_AS_OF, tables


def prune_watchlists(spark, base):
    """Watchlist entries of users that still exist, anonymous entries included."""
    t = tables(spark, base)
    return W.prune_watchlists(t.watchlists, t.deleted_users)


def trending_entries(watchlists, stocks, k: int = 5):
    """Follow requests: every watching user (and one anonymous request per top symbol) for the
    current ``k`` top gainers. Grows with the number of watchers."""
    # At most k symbols, so they travel as literals instead of being joined against every user.
    top = [r["symbol"] for r in Rp.top_gainers(stocks, k).select("symbol").collect()]
    symbols = F.array(*[F.lit(s) for s in top]) if top else F.array().cast("array<string>")
    users = watchlists.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    named = users.select("user_id", F.explode(symbols).alias("symbol"))
    anonymous = watchlists.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("user_id"), F.explode(symbols).alias("symbol"))
    return named.unionByName(anonymous)


def add_watchlist_entries(spark, base, as_of=DEFAULT_AS_OF, k: int = 5, entries=None):
    """Add ``entries`` (a DataFrame of user_id, symbol), skipping pairs the users have; by default
    the ``k`` current top gainers for every watching user."""
    t = tables(spark, base)
    if entries is None:
        entries = trending_entries(t.watchlists, t.stocks, k)
    return W.add_watchlist_entries(t.watchlists, entries, as_of).select("user_id", "symbol", "created_at", "id")


def watched_snapshot(spark, base, as_of=DEFAULT_AS_OF):
    """Each live user's watched symbols with the current quote and its freshness."""
    t = tables(spark, base)
    return W.watched_snapshot(t.watchlists, t.deleted_users, t.stocks, as_of)


def stale_watchlists(spark, base, as_of=DEFAULT_AS_OF):
    """Per live user, how many watched symbols lack a fresh quote, split by freshness label,
    to choose which users' symbols a delta refresh should add."""
    t = tables(spark, base)
    return W.stale_watchlists(t.watchlists, t.deleted_users, t.stocks, as_of)


# Reference SQL (DuckDB dialect) for the watchlist jobs, used by the tests as an independent
# statement of each result over the same tables.
PRUNE_WATCHLISTS_SQL = """
SELECT * FROM watchlists w
WHERE user_id IS NULL OR NOT EXISTS (SELECT 1 FROM deleted_users d WHERE d.user_id = w.user_id)"""

WATCHED_SNAPSHOT_SQL = f"""
SELECT w.id, w.user_id, w.symbol, s.price, s.change_percent, s.volume, s.updated_at,
  CASE WHEN s.symbol IS NULL THEN NULL
       WHEN s.updated_at IS NULL THEN 'very_stale'
       WHEN epoch_us(TIMESTAMPTZ '2024-03-28 19:30:00+00') - epoch_us(s.updated_at) < 300000000 THEN 'fresh'
       WHEN epoch_us(TIMESTAMPTZ '2024-03-28 19:30:00+00') - epoch_us(s.updated_at) < 3600000000 THEN 'stale'
       ELSE 'very_stale' END AS freshness
FROM ({PRUNE_WATCHLISTS_SQL}) w LEFT JOIN stocks s ON s.symbol = w.symbol
WHERE w.user_id IS NOT NULL"""

STALE_WATCHLISTS_SQL = f"""
WITH pairs AS (SELECT DISTINCT user_id, symbol FROM ({PRUNE_WATCHLISTS_SQL}) WHERE user_id IS NOT NULL AND symbol IS NOT NULL),
labelled AS (
  SELECT p.user_id,
    CASE WHEN s.symbol IS NULL THEN 'unquoted'
         WHEN s.updated_at IS NULL THEN 'very_stale'
         WHEN epoch_us(TIMESTAMPTZ '2024-03-28 19:30:00+00') - epoch_us(s.updated_at) < 300000000 THEN 'fresh'
         WHEN epoch_us(TIMESTAMPTZ '2024-03-28 19:30:00+00') - epoch_us(s.updated_at) < 3600000000 THEN 'stale'
         ELSE 'very_stale' END AS label
  FROM pairs p LEFT JOIN stocks s ON s.symbol = p.symbol)
SELECT user_id, count(*) AS watched,
  count(*) FILTER (WHERE label = 'fresh') AS fresh,
  count(*) FILTER (WHERE label = 'stale') AS stale,
  count(*) FILTER (WHERE label = 'very_stale') AS very_stale,
  count(*) FILTER (WHERE label = 'unquoted') AS unquoted,
  count(*) - count(*) FILTER (WHERE label = 'fresh') AS needs_refresh
FROM labelled GROUP BY user_id"""
