"""Market calendar jobs over streamed quote ticks."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockweave.functions import calendar as C
from stockweave.plans.common import tables


def exchange_time(spark, base):
    """New York date, weekday (Sunday 0), hour and minute of every tick."""
    ticks = tables(spark, base).quote_ticks.select("seq", "ts")
    return C.with_ny_time(ticks, "ts")


def previous_trading_day(spark, base):
    """Each distinct New York tick date with its previous weekday."""
    ticks = tables(spark, base).quote_ticks
    days = ticks.select(C.ny_date(F.col("ts")).alias("ny_date")).where(F.col("ny_date").isNotNull()).distinct()
    return days.select("ny_date", C.previous_weekday(F.col("ny_date")).alias("previous_day"))


def market_closed(spark, base):
    """Whether each tick falls on a New York weekend or listed holiday, and why."""
    t = tables(spark, base)
    ticks = t.quote_ticks.select("seq", "ts").withColumn("_d", C.ny_date(F.col("ts")))
    return C.with_closed_flag(ticks, "_d", t.us_market_holidays).select("seq", "ts", "closed", "reason")


def market_session(spark, base):
    """Trading session of each tick and whether it falls in the daily sync hour."""
    t = tables(spark, base)
    out = C.with_market_session(t.quote_ticks.select("seq", "ts"), "ts", t.us_market_holidays)
    return out.select("seq", "ts", "session", "sync_hour")


# Reference SQL (DuckDB dialect) for the calendar jobs, used by the tests as an independent
# statement of each result over the same tables.
_NY = "(ts AT TIME ZONE 'America/New_York')"

EXCHANGE_TIME_SQL = f"""
SELECT seq, ts, CAST({_NY} AS DATE) AS ny_date, CAST(dayofweek({_NY}) AS INT) AS ny_weekday,
  CAST(hour({_NY}) AS INT) AS ny_hour, CAST(minute({_NY}) AS INT) AS ny_minute
FROM quote_ticks"""

PREVIOUS_TRADING_DAY_SQL = f"""
SELECT ny_date, CAST(ny_date - CASE dayofweek(ny_date) WHEN 1 THEN 3 WHEN 0 THEN 2 ELSE 1 END AS DATE) AS previous_day
FROM (SELECT DISTINCT CAST({_NY} AS DATE) AS ny_date FROM quote_ticks)"""

_CLOSED_SQL = f"""
SELECT seq, ts, t.wd IN (0, 6) OR h.holiday_date IS NOT NULL AS closed,
  CASE WHEN t.wd IN (0, 6) THEN 'weekend' WHEN h.holiday_date IS NOT NULL THEN 'holiday' END AS reason,
  t.minute_of_day, t.hr
FROM (SELECT seq, ts, CAST({_NY} AS DATE) AS d, dayofweek({_NY}) AS wd, hour({_NY}) AS hr,
             hour({_NY}) * 60 + minute({_NY}) AS minute_of_day FROM quote_ticks) t
LEFT JOIN (SELECT DISTINCT holiday_date FROM us_market_holidays) h ON h.holiday_date = t.d"""

MARKET_CLOSED_SQL = f"SELECT seq, ts, closed, reason FROM ({_CLOSED_SQL})"

MARKET_SESSION_SQL = f"""
SELECT seq, ts,
  CASE WHEN closed THEN 'closed' WHEN minute_of_day >= 240 AND minute_of_day < 570 THEN 'pre_market'
       WHEN minute_of_day >= 570 AND minute_of_day < 960 THEN 'regular'
       WHEN minute_of_day >= 960 AND minute_of_day < 1200 THEN 'after_hours' ELSE 'closed' END AS session,
  NOT closed AND hr = 6 AS sync_hour
FROM ({_CLOSED_SQL})"""
