"""Daily bars: filtering to the listed universe, percent changes against the stored or the
previous bar's close, shaping bars as snapshot writes, and summaries.

Operators accept bars of one or many trade dates; every result is keyed by
(trade_date, symbol), so a backfill of many dates is one job rather than a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockweave.functions.metrics import bar_change_percent as change_expr
from stockweave.functions.numbers import round_half_away, trunc_to_long, truthy


def valid_symbols(tickers: DataFrame) -> DataFrame:
    """Distinct non-empty symbols of the listed universe (exact text)."""
    return tickers.select("symbol").where(F.col("symbol").isNotNull() & (F.col("symbol") != "")).distinct()


def previous_closes(stocks: DataFrame) -> DataFrame:
    """The stored truthy price per symbol, the base of the next daily load's change."""
    return stocks.where(truthy(F.col("price"))).select("symbol", F.col("price").alias("previous_close"))


def bars_for(bars: DataFrame, trade_date=None) -> DataFrame:
    return bars if trade_date is None else bars.where(F.col("trade_date") == F.lit(trade_date).cast("date"))


def bars_in_universe(bars: DataFrame, valid: DataFrame, trade_date=None) -> DataFrame:
    """Bars whose symbol is listed (semi join: never duplicates a bar)."""
    return bars_for(bars, trade_date).join(valid, "symbol", "left_semi")


def attach_previous_close(in_universe: DataFrame, closes: DataFrame) -> DataFrame:
    """Each bar with the stored previous close of its symbol (NULL when none)."""
    return in_universe.join(closes, "symbol", "left")


def with_bar_change(bars_with_prev: DataFrame) -> DataFrame:
    return bars_with_prev.withColumn(
        "change_percent", change_expr(F.col("close"), F.col("previous_close"), F.col("open")))


def bar_provenance() -> F.Column:
    """``raw`` for a bar row: {polygon_bar, vwap, timestamp, num_trades}, NULL members omitted."""
    return F.to_json(F.struct(
        F.try_parse_json(F.col("record")).alias("polygon_bar"),
        F.col("vwap").alias("vwap"),
        F.col("bar_time_ms").alias("timestamp"),
        F.col("num_trades").alias("num_trades")))


def bar_rows(changed: DataFrame, as_of) -> DataFrame:
    """Priced bars as snapshot writes of the daily writer: name and fundamentals NULL."""
    priced = changed.where(truthy(F.col("close")))
    return priced.select(
        "trade_date", "symbol",
        F.lit(None).cast("string").alias("name"),
        F.col("close").alias("price"), "open", "high", "low", "close",
        trunc_to_long(F.col("volume")).alias("volume"),
        "change_percent",
        bar_provenance().alias("raw"),
        F.lit(as_of).cast("timestamp").alias("updated_at"),
        F.lit(None).cast("double").alias("market_cap"),
        F.lit(None).cast("bigint").alias("shares_float"),
        F.lit(None).cast("double").alias("relative_volume"),
    )


def daily_summary(bars: DataFrame, valid: DataFrame, rows: DataFrame, trade_date=None) -> DataFrame:
    """Counts per trade date: bars received, universe size, processed, updated, skipped, errors.

    A given ``trade_date`` has its row even if no bar came for it."""
    day = bars_for(bars, trade_date)
    flagged = day.join(valid.withColumn("_listed", F.lit(True)), "symbol", "left")
    per_day = flagged.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("bars_received"),
        F.count_if(F.col("_listed").isNotNull()).alias("processed"),
        F.count_if(F.col("_listed").isNotNull() & truthy(F.col("close"))).alias("updated"),
    )
    universe = valid.agg(F.count(F.lit(1)).alias("universe_size"), F.lit(1).alias("_one"))
    if trade_date is None:
        out = per_day.withColumn("_one", F.lit(1)).join(universe, "_one", "left")
    else:
        asked = universe.withColumn("trade_date", F.lit(trade_date).cast("date"))
        out = asked.join(per_day, "trade_date", "left").fillna(0, ["bars_received", "processed", "updated"])
    return out.select(
        "trade_date", F.col("bars_received").cast("bigint"), F.col("universe_size").cast("bigint"),
        F.col("processed").cast("bigint"), F.col("updated").cast("bigint"),
        (F.col("bars_received") - F.col("updated")).cast("bigint").alias("skipped"),
        F.lit(0).cast("bigint").alias("errors"))


def daily_change_history(bars: DataFrame, valid: DataFrame) -> DataFrame:
    """For every bar date, the change a day-by-day load from an empty snapshot computes: the
    previous close is the symbol's latest earlier kept bar (window per symbol, date order)."""
    kept = bars.join(valid, "symbol", "left_semi").where(truthy(F.col("close")))
    w = Window.partitionBy("symbol").orderBy("trade_date")
    hist = kept.withColumn("previous_close", F.lag("close").over(w))
    return with_bar_change(hist)


def bar_relative_volume(history: DataFrame, lookback: int = 10) -> DataFrame:
    """Volume over the mean volume of the symbol's previous ``lookback`` kept bars, 2 places."""
    w = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(-lookback, -1)
    out = history.withColumn("avg10", F.avg("volume").over(w))
    v, a = F.col("volume"), F.col("avg10")
    rel = F.when(v.isNotNull() & a.isNotNull() & (a != 0), round_half_away(v / a, 2))
    return out.withColumn("relative_volume", rel)
