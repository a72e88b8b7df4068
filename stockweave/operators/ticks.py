"""Trade statistics per symbol and New York trading session, from the quote tick stream.

Redelivered messages repeat a ``seq`` with identical content, so each ``seq`` counts once. The
de-duplication shuffles on the whole message, ``seq`` included, which spreads evenly however
hot a symbol is; the per-session aggregation then combines map-side, so a symbol carrying a
large share of all ticks costs one partial row per task before its shuffle, never one task
holding its ticks. Both are hash aggregations (no per-task sort of the ticks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockweave.functions.calendar import with_market_session

OPEN_SESSIONS = ("pre_market", "regular", "after_hours")


def unique_ticks(ticks: DataFrame) -> DataFrame:
    """One row per message ``seq``. Copies of a message are identical, so grouping by every
    column equals keeping one row per ``seq`` and needs no per-group buffer."""
    return ticks.select("seq", "ts", "symbol", "price", "volume").distinct()


def session_vwap(ticks: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per symbol, New York trade date and open session: ticks, traded volume, VWAP, price
    range and first and last tick time.

    A tick trades when its price and volume are both positive; only trading ticks enter the
    volume, the VWAP (sum of price x volume over sum of volume) and the range.
    Every tick in the session counts in ``ticks``. Ticks outside a session or on a closed day
    are left out."""
    labelled = with_market_session(unique_ticks(ticks), "ts", holidays).where(F.col("session").isin(*OPEN_SESSIONS))
    trades = (F.col("price") > 0) & (F.col("volume") > 0)
    price = F.when(trades, F.col("price"))
    volume = F.when(trades, F.col("volume"))
    stats = labelled.groupBy("symbol", F.col("_ny_date").alias("trade_date"), "session").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.sum(volume).alias("_volume"),
        F.sum(price * volume).alias("_notional"),
        F.min(price).alias("low"),
        F.max(price).alias("high"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return stats.select(
        "symbol", "trade_date", "session", "ticks",
        F.coalesce(F.col("_volume"), F.lit(0)).cast("bigint").alias("volume"),
        (F.col("_notional") / F.col("_volume")).alias("vwap"),
        "low", "high", "first_ts", "last_ts",
    )


def tick_volume_check(stocks: DataFrame, ticks: DataFrame, holidays: DataFrame, tolerance: float = 0.25) -> DataFrame:
    """Each stored quote against the tick stream on the New York date it was last written.

    Per stored symbol with an ``updated_at``: the stored volume and price, the volume traded in
    ticks over all sessions and in the regular session that date, the regular-session VWAP, and
    ``volume_gap`` flagging a stored volume off the all-session tick volume by more than
    ``tolerance`` (a fraction), or a stored volume with no traded ticks at all. Symbols match
    exactly. The per-session statistics are reduced to one row per symbol and date (at most
    three sessions each) before the join, which is on (symbol, date) with one stored row per
    symbol."""
    stats = session_vwap(ticks, holidays)
    regular = F.col("session") == "regular"
    daily = stats.groupBy("symbol", "trade_date").agg(
        F.sum("volume").alias("tick_volume"),
        F.sum(F.when(regular, F.col("volume"))).alias("regular_volume"),
        F.max(F.when(regular, F.col("vwap"))).alias("regular_vwap"),
    )
    stored = stocks.where(F.col("updated_at").isNotNull()).select(
        "symbol", F.to_date(F.from_utc_timestamp("updated_at", "America/New_York")).alias("trade_date"),
        F.col("volume").alias("stored_volume"), F.col("price").alias("stored_price"))
    joined = stored.join(daily, ["symbol", "trade_date"], "left")
    tick_volume = F.coalesce(F.col("tick_volume"), F.lit(0)).cast("bigint")
    off = F.abs(F.col("stored_volume") - tick_volume) > F.lit(tolerance) * tick_volume
    gap = F.when(F.col("stored_volume").isNull(), F.lit(None).cast("boolean")).when(
        tick_volume == 0, F.col("stored_volume") != 0).otherwise(off)
    return joined.select(
        "symbol", "trade_date", "stored_volume", "stored_price", tick_volume.alias("tick_volume"),
        F.coalesce(F.col("regular_volume"), F.lit(0)).cast("bigint").alias("regular_volume"),
        "regular_vwap", gap.alias("volume_gap"))
