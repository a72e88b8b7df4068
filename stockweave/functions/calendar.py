"""The US equity market calendar as column expressions: New York civil time, closed days,
trading sessions and the previous weekday.

New York time is derived from UTC instants with the tz database rules, so daylight saving is
handled by Spark. Sessions and holidays are data (a holiday table), never hard-coded dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXCHANGE_TZ = "America/New_York"

# Session boundaries in minutes after New York midnight: pre-market opens 04:00, the regular
# session 09:30, after-hours 16:00, and trading ends 20:00.
PRE_MARKET_OPEN = 4 * 60
REGULAR_OPEN = 9 * 60 + 30
REGULAR_CLOSE = 16 * 60
AFTER_HOURS_CLOSE = 20 * 60
# The daily full sync runs in the 06:00 New York hour.
SYNC_HOUR = 6


def ny_local(ts: Column) -> Column:
    """Timestamp whose UTC wall clock reads as New York civil time (session time zone UTC)."""
    return F.from_utc_timestamp(ts, EXCHANGE_TZ)


def ny_date(ts: Column) -> Column:
    return F.to_date(ny_local(ts))


def weekday0(d: Column) -> Column:
    """Day of week with Sunday 0 through Saturday 6."""
    return F.dayofweek(d) - 1


def previous_weekday(d: Column) -> Column:
    """Previous weekday: Monday gives Friday, Sunday and Saturday give Friday. Holidays count
    as weekdays; join a holiday table afterwards to skip them."""
    wd = weekday0(d)
    return F.date_sub(d, F.when(wd == 1, 3).when(wd == 0, 2).otherwise(1))


def with_ny_time(df: DataFrame, ts_col: str, prefix: str = "ny_") -> DataFrame:
    """Add New York date, weekday (Sunday 0), hour and minute of ``ts_col``."""
    local = ny_local(F.col(ts_col))
    return df.withColumns({
        f"{prefix}date": F.to_date(local),
        f"{prefix}weekday": weekday0(F.to_date(local)).cast("int"),
        f"{prefix}hour": F.hour(local).cast("int"),
        f"{prefix}minute": F.minute(local).cast("int"),
    })


def distinct_holidays(holidays: DataFrame) -> DataFrame:
    """One row per holiday date, flagged for a left join."""
    return holidays.select(F.col("holiday_date").alias("_holiday_date")).where(
        F.col("_holiday_date").isNotNull()).distinct().withColumn("_is_holiday", F.lit(True))


def with_closed_flag(df: DataFrame, date_col: str, holidays: DataFrame) -> DataFrame:
    """Add ``closed`` and ``reason`` for a New York date column: weekend first, then holiday.

    The holiday table is a calendar (a few rows per year); Spark broadcasts it on its own
    size estimate, so the fact side is never shuffled.
    """
    hol = distinct_holidays(holidays)
    joined = df.join(hol, F.col(date_col) == F.col("_holiday_date"), "left")
    wd = weekday0(F.col(date_col))
    reason = (F.when(wd.isin(0, 6), F.lit("weekend"))
              .when(F.col("_is_holiday"), F.lit("holiday")))
    return (joined.withColumn("reason", reason)
            .withColumn("closed", F.col("reason").isNotNull())
            .drop("_holiday_date", "_is_holiday"))


def session_label(closed: Column, hour: Column, minute: Column) -> Column:
    """pre_market, regular, after_hours or closed from New York hour and minute."""
    m = hour * 60 + minute
    return (F.when(closed, F.lit("closed"))
            .when((m >= PRE_MARKET_OPEN) & (m < REGULAR_OPEN), F.lit("pre_market"))
            .when((m >= REGULAR_OPEN) & (m < REGULAR_CLOSE), F.lit("regular"))
            .when((m >= REGULAR_CLOSE) & (m < AFTER_HOURS_CLOSE), F.lit("after_hours"))
            .otherwise(F.lit("closed")))


def with_market_session(df: DataFrame, ts_col: str, holidays: DataFrame) -> DataFrame:
    """Add New York time parts, ``closed``/``reason``, ``session`` and ``sync_hour``."""
    out = with_closed_flag(with_ny_time(df, ts_col, "_ny_"), "_ny_date", holidays)
    out = out.withColumn("session", session_label(F.col("closed"), F.col("_ny_hour"), F.col("_ny_minute")))
    out = out.withColumn("sync_hour", (~F.col("closed")) & (F.col("_ny_hour") == SYNC_HOUR))
    return out


def is_closed_instant(spark, as_of, holidays: DataFrame) -> bool:
    """Whether an instant falls on a New York weekend or listed holiday (a one-row check)."""
    one = spark.range(1).select(F.lit(as_of).cast("timestamp").alias("_as_of"))
    one = with_closed_flag(one.withColumn("_d", ny_date(F.col("_as_of"))), "_d", holidays)
    return bool(one.select("closed").first()[0])
