"""Jobs over the quote tick stream's landed history."""

from __future__ import annotations

from stockweave.operators import ticks as T
from stockweave.plans.common import tables


def session_vwap(spark, base):
    """Volume-weighted average price, traded volume and price range per symbol, New York trade
    date and session, for checking stored day volumes and prices against the tick stream."""
    t = tables(spark, base)
    return T.session_vwap(t.quote_ticks, t.us_market_holidays)


def tick_volume_check(spark, base, tolerance: float = 0.25):
    """Stored day volumes and prices against the tick stream's traded volume and regular-session
    VWAP on each row's New York write date, flagging volumes off by more than ``tolerance``."""
    t = tables(spark, base)
    return T.tick_volume_check(t.stocks, t.quote_ticks, t.us_market_holidays, tolerance)


# Reference SQL (DuckDB dialect) for the tick jobs, used by the tests as an independent
# statement of each result over the same tables.
_NY = "(ts AT TIME ZONE 'America/New_York')"

SESSION_VWAP_SQL = f"""
WITH unique_ticks AS (SELECT DISTINCT * FROM quote_ticks),
timed AS (
  SELECT symbol, seq, ts, price, volume, CAST({_NY} AS DATE) AS trade_date, dayofweek({_NY}) AS wd,
    hour({_NY}) * 60 + minute({_NY}) AS minute_of_day
  FROM unique_ticks),
labelled AS (
  SELECT t.*, CASE WHEN t.wd IN (0, 6) OR h.holiday_date IS NOT NULL THEN 'closed'
                   WHEN minute_of_day >= 240 AND minute_of_day < 570 THEN 'pre_market'
                   WHEN minute_of_day >= 570 AND minute_of_day < 960 THEN 'regular'
                   WHEN minute_of_day >= 960 AND minute_of_day < 1200 THEN 'after_hours'
                   ELSE 'closed' END AS session,
    t.price > 0 AND t.volume > 0 AS trades
  FROM timed t LEFT JOIN (SELECT DISTINCT holiday_date FROM us_market_holidays) h ON h.holiday_date = t.trade_date)
SELECT symbol, trade_date, session, count(*) AS ticks,
  coalesce(sum(volume) FILTER (WHERE trades), 0) AS volume,
  sum(price * volume) FILTER (WHERE trades) / sum(volume) FILTER (WHERE trades) AS vwap,
  min(price) FILTER (WHERE trades) AS low,
  max(price) FILTER (WHERE trades) AS high,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM labelled WHERE session <> 'closed'
GROUP BY symbol, trade_date, session"""

TICK_VOLUME_CHECK_SQL = f"""
WITH stats AS ({SESSION_VWAP_SQL}),
daily AS (
  SELECT symbol, trade_date, sum(volume) AS tick_volume,
    sum(volume) FILTER (WHERE session = 'regular') AS regular_volume,
    max(vwap) FILTER (WHERE session = 'regular') AS regular_vwap
  FROM stats GROUP BY symbol, trade_date),
stored AS (
  SELECT symbol, CAST(updated_at AT TIME ZONE 'America/New_York' AS DATE) AS trade_date,
    volume AS stored_volume, price AS stored_price
  FROM stocks WHERE updated_at IS NOT NULL)
SELECT s.symbol, s.trade_date, stored_volume, stored_price, coalesce(tick_volume, 0) AS tick_volume,
  coalesce(regular_volume, 0) AS regular_volume, regular_vwap,
  CASE WHEN stored_volume IS NULL THEN NULL
       WHEN coalesce(tick_volume, 0) = 0 THEN stored_volume <> 0
       ELSE abs(stored_volume - tick_volume) > 0.25 * tick_volume END AS volume_gap
FROM stored s LEFT JOIN daily d ON d.symbol = s.symbol AND d.trade_date = s.trade_date"""
