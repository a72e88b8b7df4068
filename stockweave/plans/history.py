"""Jobs over the log of snapshot writes: past snapshots, screens over time and quote freshness."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockweave.functions.calendar import ny_date
from stockweave.operators import history as H
from stockweave.operators.daily import valid_symbols
from stockweave.operators.screen import Bounds
from stockweave.plans.common import tables
from stockweave.sources.stored import StoredTable

MOMENTUM = Bounds(price_min=5, price_max=150, volume_min=10_000, change_min=2)


def snapshot_history(spark, base):
    """Every state each symbol has had, stored as the table ``snapshot_history``.

    The snapshot after write ``s`` is the rows with from_seq <= s and to_seq above s or NULL."""
    return StoredTable(spark, "snapshot_history").replace(H.snapshot_history(tables(spark, base).stock_updates))


def screen_entries(spark, base, bounds: Bounds = MOMENTUM):
    """When each stock entered and left a screen, by its writes."""
    return H.screen_entries(tables(spark, base).stock_updates, bounds)


def freshness_history(spark, base):
    """How many listed symbols had a fresh, stale, very stale or no quote, every five minutes of each past session."""
    t = tables(spark, base)
    day = ny_date(F.col("updated_at"))
    first, last = t.stock_updates.agg(F.min(day), F.max(day)).first()
    return H.freshness_history(t.stock_updates, valid_symbols(t.stock_tickers), H.session_instants(first, last, t.us_market_holidays))


# Reference SQL (DuckDB dialect), used by the tests as an independent statement of each result.
SNAPSHOT_HISTORY_SQL = """
SELECT symbol, seq AS from_seq, lead(seq) OVER w AS to_seq, name, price,
  s[1] AS open, s[2] AS high, s[3] AS low, s[4] AS close,
  volume, change_percent, raw, updated_at, market_cap, shares_float, relative_volume
FROM (SELECT *, last_value(CASE WHEN writer <> 'screen' THEN [open, high, low, close] END IGNORE NULLS)
        OVER (PARTITION BY symbol ORDER BY seq ROWS UNBOUNDED PRECEDING) AS s FROM stock_updates)
WINDOW w AS (PARTITION BY symbol ORDER BY seq)"""

SCREEN_ENTRIES_SQL = """
WITH judged AS (
  SELECT symbol, seq, updated_at, price, coalesce(NOT isnan(price) AND price BETWEEN 5 AND 150 AND volume >= 10000
    AND NOT isnan(change_percent) AND change_percent >= 2, false) AS met FROM stock_updates),
spells AS (
  SELECT *, count(*) FILTER (WHERE NOT met) OVER (PARTITION BY symbol ORDER BY seq) AS spell,
    lead(seq) OVER w AS n_seq, lead(updated_at) OVER w AS n_at, lead(price) OVER w AS n_price
  FROM judged WINDOW w AS (PARTITION BY symbol ORDER BY seq))
SELECT symbol, min(seq) AS entered_seq, arg_min(updated_at, seq) AS entered_at, arg_min(price, seq) AS entry_price,
  arg_max(struct_pack(v := n_seq), seq).v AS left_seq, arg_max(struct_pack(v := n_at), seq).v AS left_at,
  arg_max(struct_pack(v := n_price), seq).v AS exit_price, count(*) AS updates
FROM spells WHERE met GROUP BY symbol, spell"""

FRESHNESS_HISTORY_SQL = """
WITH span AS (SELECT CAST(min(timezone('America/New_York', updated_at)) AS DATE) AS a, CAST(max(timezone('America/New_York', updated_at)) AS DATE) AS b FROM stock_updates),
days AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
instants AS (
  SELECT timezone('America/New_York', day + INTERVAL 570 MINUTE + to_minutes(CAST(5 * i AS BIGINT))) AS as_of FROM days, range(79) r(i)
  WHERE isodow(day) < 6 AND day NOT IN (SELECT holiday_date FROM us_market_holidays)),
listed AS (SELECT DISTINCT symbol FROM stock_tickers WHERE symbol <> ''),
ages AS (
  SELECT as_of, symbol, (epoch_us(as_of) - max(epoch_us(updated_at)) FILTER (WHERE updated_at <= as_of)) / 1e6 AS age
  FROM instants CROSS JOIN listed LEFT JOIN stock_updates USING (symbol) GROUP BY as_of, symbol)
SELECT as_of, count(*) FILTER (WHERE age < 300) AS fresh, count(*) FILTER (WHERE age >= 300 AND age < 3600) AS stale,
  count(*) FILTER (WHERE age >= 3600) AS very_stale, count(*) FILTER (WHERE age IS NULL) AS never, avg(age) AS mean_age_seconds
FROM ages GROUP BY as_of"""
