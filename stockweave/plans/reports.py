"""Snapshot reports, the stored top movers table and the SQL surface."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockweave.operators import reports as Rp
from stockweave.operators.ranking import global_rank
from stockweave.plans.common import DEFAULT_AS_OF, tables
from stockweave.session import prepare
from stockweave.sources.stored import StoredTable


def active_stocks(spark, base, as_of=DEFAULT_AS_OF):
    """Quotes with a volume, labelled by freshness, ranked by volume."""
    return Rp.active_stocks(tables(spark, base).stocks, as_of)


def update_stats(spark, base, as_of=DEFAULT_AS_OF):
    """One row of snapshot statistics."""
    return Rp.update_stats(tables(spark, base).stocks, as_of)


def watchlist_symbols(spark, base, limit: int = 100):
    """Distinct watched symbols, most recently added first."""
    return Rp.watchlist_symbols(tables(spark, base).watchlists, limit)


def new_symbols(spark, base, limit: int = 100):
    """Listed symbols with no stored quote."""
    t = tables(spark, base)
    return Rp.new_symbols(t.stock_tickers, t.stocks, limit)


def top_volume(spark, base, k: int = 50):
    return Rp.top_volume(tables(spark, base).stocks, k)


def top_gainers(spark, base, k: int = 30):
    return Rp.top_gainers(tables(spark, base).stocks, k)


def top_losers(spark, base, k: int = 20):
    return Rp.top_losers(tables(spark, base).stocks, k)


def top_movers(spark, base, k: int = 100):
    return Rp.top_movers(tables(spark, base).stocks, k)


# The last position up to which a page is taken from the head of the order; each task then holds that many symbols
# at most. Pages beyond it are read from the numbered universe.
HEAD_POSITIONS = 100_000


def numbered_universe(spark, base) -> DataFrame:
    """Every listed symbol with its position (``pos``, from 0) in symbol order.

    It is stored by position, so that a page, however deep, reads only the files that hold it. Keep it to
    read many pages of one universe."""
    ranked = global_rank(tables(spark, base).stock_tickers.select("symbol"), [F.asc("symbol")], "pos", start=0)
    return StoredTable(spark, "numbered_universe").replace(ranked.repartitionByRange("pos").sortWithinPartitions("pos"))


def universe_page(spark, base, limit: int = 1000, offset: int = 0, numbered: DataFrame | None = None):
    """Positions ``offset`` to ``offset + limit - 1`` of the listed universe in symbol order, without
    empty symbols. ``numbered`` is a stored :func:`numbered_universe`, made here when a deep page needs it."""
    if numbered is None and offset + limit <= HEAD_POSITIONS:
        return Rp.universe_page(tables(spark, base).stock_tickers, limit, offset)
    numbered = numbered_universe(spark, base) if numbered is None else numbered
    pos = F.col("pos")
    return numbered.where((pos >= offset) & (pos < offset + limit) & (F.col("symbol") != "")).select("pos", "symbol")


def delta_symbols(spark, base, n: int = 100):
    return Rp.delta_symbols(tables(spark, base).stocks, n)


def refresh_top_movers(spark, base, k: int = 100):
    """Recompute top movers and store them as the table ``top_movers``.

    Other sessions read it with ``StoredTable(spark, "top_movers").read()``, SQL users of this session under its name.
    Readers keep the old copy until the new one is complete, also if this job fails."""
    stored = StoredTable(spark, "top_movers").replace(Rp.top_movers(tables(spark, base).stocks, k))
    stored.createOrReplaceTempView("top_movers")
    return stored.select("rank", "symbol", "change_percent")


# The ranking is worked out whenever the view is read, so that it follows the stocks table. A quote's rank is the number of
# quotes in higher volume bands, ahead of it in its band, and ahead of it among those of one volume whose symbols start
# alike; so no task numbers more than one such group, even if a third of all quotes have the same volume.
ACTIVE_STOCKS_VIEW = """
CREATE OR REPLACE TEMPORARY VIEW active_stocks AS
WITH quotes AS (
  SELECT symbol, volume, updated_at, substr(symbol, 1, 2) AS start,
         CAST(signum(volume) * floor(ln(abs(CAST(volume AS DOUBLE)) + 1) * 100) AS INT) AS band
  FROM stocks WHERE volume IS NOT NULL),
groups AS (SELECT band, volume, start, count(*) AS n FROM quotes GROUP BY band, volume, start),
bands AS (SELECT band, sum(n) AS n FROM groups GROUP BY band),
higher AS (SELECT band, sum(n) OVER (ORDER BY band DESC) - n AS ahead FROM bands),
placed AS (SELECT volume, start, band, sum(n) OVER (PARTITION BY band ORDER BY volume DESC, start) - n AS ahead FROM groups)
SELECT higher.ahead + placed.ahead + row_number() OVER (PARTITION BY quotes.volume, quotes.start ORDER BY symbol) AS rank,
  symbol, quotes.volume, updated_at,
  CASE WHEN updated_at > TIMESTAMP '{as_of}' - INTERVAL 5 MINUTES THEN 'fresh'
       WHEN updated_at > TIMESTAMP '{as_of}' - INTERVAL 1 HOUR THEN 'stale' ELSE 'very_stale' END AS freshness
FROM quotes JOIN placed ON quotes.volume = placed.volume AND quotes.start = placed.start JOIN higher ON placed.band = higher.band"""

# SQL table functions over the registered views. Parameters cannot be a LIMIT, so the limit
# is a filter on row_number, which Spark still plans as a top-k.
SQL_FUNCTIONS = {
    "get_new_symbols": """
CREATE OR REPLACE TEMPORARY FUNCTION get_new_symbols(limit_count INT DEFAULT 100)
RETURNS TABLE (rank INT, symbol STRING)
RETURN SELECT rank, symbol FROM (
  SELECT CAST(row_number() OVER (ORDER BY t.symbol) AS INT) AS rank, t.symbol
  FROM stock_tickers t LEFT ANTI JOIN stocks s ON s.symbol = t.symbol
  WHERE t.symbol IS NOT NULL) WHERE rank <= limit_count""",
    "get_watchlist_symbols": """
CREATE OR REPLACE TEMPORARY FUNCTION get_watchlist_symbols(limit_count INT DEFAULT 100)
RETURNS TABLE (rank INT, symbol STRING, last_added TIMESTAMP)
RETURN SELECT rank, symbol, last_added FROM (
  SELECT CAST(row_number() OVER (ORDER BY last_added DESC NULLS LAST, symbol) AS INT) AS rank, symbol, last_added
  FROM (SELECT symbol, max(created_at) AS last_added FROM watchlists GROUP BY symbol))
WHERE rank <= limit_count""",
    "get_update_stats": """
CREATE OR REPLACE TEMPORARY FUNCTION get_update_stats()
RETURNS TABLE (total_stocks BIGINT, fresh_stocks BIGINT, stale_stocks BIGINT, never_updated BIGINT,
               avg_price DOUBLE, total_volume BIGINT, last_update TIMESTAMP)
RETURN SELECT count(*), count_if(updated_at > TIMESTAMP '{as_of}' - INTERVAL 5 MINUTES),
  count_if(updated_at <= TIMESTAMP '{as_of}' - INTERVAL 5 MINUTES), count_if(updated_at IS NULL),
  avg(price), CAST(sum(volume) AS BIGINT), max(updated_at) FROM stocks""",
}

TABLES = ("stocks", "stock_tickers", "watchlists", "us_market_holidays")


def register_sql(spark, base, as_of=DEFAULT_AS_OF):
    """Register the tables, the ``active_stocks`` and ``top_movers`` views and the three read
    functions for SQL users. Returns (name, kind) rows.

    ``active_stocks`` and the functions read the tables anew at every use; ``top_movers`` is the stored
    table, which is refreshed here and by :func:`refresh_top_movers`."""
    prepare(spark)
    t = tables(spark, base)
    for name in TABLES:
        getattr(t, name).createOrReplaceTempView(name)
    refresh_top_movers(spark, base)
    for ddl in (ACTIVE_STOCKS_VIEW, *SQL_FUNCTIONS.values()):
        spark.sql(ddl.format(as_of=as_of))
    names = [(n, "table", n) for n in TABLES] + [
        ("active_stocks", "view", "active_stocks"), ("top_movers", "view", "top_movers"),
        ("get_new_symbols", "function", "get_new_symbols()"),
        ("get_watchlist_symbols", "function", "get_watchlist_symbols()"),
        ("get_update_stats", "function", "get_update_stats()")]
    # Each row comes from querying the registered object, so a name that does not resolve fails.
    checks = [f"SELECT '{n}' AS name, '{k}' AS kind FROM (SELECT count(*) AS n FROM {q})" for n, k, q in names]
    return spark.sql(" UNION ALL ".join(checks))


def sql_surface(spark, base, as_of=DEFAULT_AS_OF):
    """Expose the tables, views and read functions to SQL; one row per registered name."""
    return register_sql(spark, base, as_of)


# Reference SQL (DuckDB dialect) for the reports at their default parameters, used by the tests
# as an independent statement of each result over the same tables.
AS_OF_SQL = "TIMESTAMPTZ '2024-03-28 19:30:00+00'"

ACTIVE_STOCKS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY volume DESC, symbol) AS BIGINT) AS rank, symbol, volume, updated_at,
  CASE WHEN updated_at IS NULL THEN 'very_stale'
       WHEN epoch_us({AS_OF_SQL}) - epoch_us(updated_at) < 300000000 THEN 'fresh'
       WHEN epoch_us({AS_OF_SQL}) - epoch_us(updated_at) < 3600000000 THEN 'stale'
       ELSE 'very_stale' END AS freshness
FROM stocks WHERE volume IS NOT NULL"""

UPDATE_STATS_SQL = f"""
SELECT count(*) AS total_stocks,
  count(*) FILTER (WHERE updated_at > {AS_OF_SQL} - INTERVAL 5 MINUTE) AS fresh_stocks,
  count(*) FILTER (WHERE updated_at <= {AS_OF_SQL} - INTERVAL 5 MINUTE) AS stale_stocks,
  count(*) FILTER (WHERE updated_at IS NULL) AS never_updated,
  avg(price) AS avg_price, CAST(sum(volume) AS BIGINT) AS total_volume, max(updated_at) AS last_update
FROM stocks"""

WATCHLIST_SYMBOLS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY last_added DESC NULLS LAST, symbol) AS INT) AS rank, symbol, last_added
  FROM (SELECT symbol, max(created_at) AS last_added FROM watchlists GROUP BY symbol))
WHERE rank <= 100"""

NEW_SYMBOLS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY t.symbol) AS INT) AS rank, t.symbol
  FROM stock_tickers t WHERE NOT EXISTS (SELECT 1 FROM stocks s WHERE s.symbol = t.symbol))
WHERE rank <= 100"""

TOP_VOLUME_SQL = """
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY volume DESC, symbol) AS INT) AS rank, symbol, volume
               FROM stocks WHERE volume IS NOT NULL) WHERE rank <= 50"""

TOP_GAINERS_SQL = """
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY change_percent DESC, symbol) AS INT) AS rank, symbol,
                      change_percent
               FROM stocks WHERE change_percent IS NOT NULL AND NOT isnan(change_percent)) WHERE rank <= 30"""

TOP_LOSERS_SQL = """
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY change_percent, symbol) AS INT) AS rank, symbol,
                      change_percent
               FROM stocks WHERE change_percent IS NOT NULL AND NOT isnan(change_percent)) WHERE rank <= 20"""

TOP_MOVERS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY abs(change_percent) DESC, symbol) AS INT) AS rank, symbol, name, price,
         change_percent, volume, market_cap, relative_volume, updated_at
  FROM stocks
  WHERE change_percent IS NOT NULL AND NOT isnan(change_percent) AND volume IS NOT NULL AND price IS NOT NULL)
WHERE rank <= 100"""

UNIVERSE_PAGE_SQL = """
SELECT pos, symbol FROM (
  SELECT CAST(row_number() OVER (ORDER BY symbol) - 1 AS BIGINT) AS pos, symbol FROM stock_tickers)
WHERE pos < 1000 AND symbol <> ''"""

DELTA_SYMBOLS_SQL = f"""
WITH tagged AS (
  SELECT 0 AS b, rank, symbol FROM ({TOP_VOLUME_SQL})
  UNION ALL SELECT 1, rank, symbol FROM ({TOP_GAINERS_SQL})
  UNION ALL SELECT 2, rank, symbol FROM ({TOP_LOSERS_SQL})),
firsts AS (SELECT symbol, arg_min(b, b * 1000000 + rank) AS b, min(b * 1000000 + rank) AS o FROM tagged GROUP BY symbol)
SELECT CAST(row_number() OVER (ORDER BY o) - 1 AS INT) AS pos, symbol,
       CASE b WHEN 0 THEN 'volume' WHEN 1 THEN 'gainers' ELSE 'losers' END AS bucket
FROM firsts"""
