"""Operators on small rows built here, including the odd cases each rule singles out."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockweave.functions import calendar as C
from stockweave.functions.metrics import (bar_change_percent, quote_change_percent, relative_volume_refresh,
                                          relative_volume_screen)
from stockweave.functions.numbers import lenient_number, round_half_away
from stockweave.operators import reports as Rp
from stockweave.operators import screen as S
from stockweave.operators.reconcile import SCREEN_SENDS
from stockweave.operators.snapshot import snapshot_as_of, upsert
from stockweave.sources.tables import SCHEMAS, STOCKS_COLUMNS

AS_OF = "2024-03-28 19:30:00"


def stocks(spark, rows):
    """A stocks table from partial rows (dicts); missing columns are NULL."""
    full = [tuple(r.get(c) for c in STOCKS_COLUMNS) for r in rows]
    return spark.createDataFrame(full, SCHEMAS["stocks"])


def values(df, col, order="symbol"):
    return [r[col] for r in df.orderBy(order).collect()]


def test_strict_screen_bounds(spark):
    df = stocks(spark, [
        {"symbol": "A", "price": 5.0, "shares_float": 10}, {"symbol": "B", "price": 4.99, "shares_float": 10},
        {"symbol": "C", "price": 0.0, "shares_float": 10}, {"symbol": "D", "price": None, "shares_float": 10},
        {"symbol": "E", "price": 10.0, "shares_float": None}, {"symbol": "F", "price": float("nan")},
    ])
    assert values(S.screen_strict(df, S.Bounds(price_min=5)), "symbol") == ["A", "E"]
    assert values(S.screen_strict(df, S.Bounds(price_max=0)), "symbol") == ["C"]
    assert values(S.screen_strict(df, S.Bounds(float_max=1_000_000)), "symbol") == ["A", "B", "C"]
    assert values(S.screen_strict(df, S.Bounds()), "symbol") == ["A", "B", "C", "E"]


def test_lenient_screen_bounds(spark):
    df = stocks(spark, [
        {"symbol": "Z", "change_percent": 0.0, "price": 0.0}, {"symbol": "N", "change_percent": None},
        {"symbol": "F", "change_percent": 5.0, "price": 6.0}, {"symbol": "O", "change_percent": 1.0},
        {"symbol": "M", "change_percent": -3.0, "price": 4.0},
    ])
    assert values(S.screen_lenient(df, S.Bounds(change_min=5)), "symbol") == ["F", "N", "Z"]
    assert values(S.screen_lenient(df, S.Bounds(change_min=0)), "symbol") == ["F", "M", "N", "O", "Z"]
    assert values(S.screen_lenient(df, S.Bounds(price_min=5)), "symbol") == ["F", "N", "O", "Z"]


def test_fresh_quotes_boundary(spark):
    stamp = dt.datetime(2024, 3, 28, 19, 30)
    df = stocks(spark, [
        {"symbol": "EXACT", "updated_at": stamp - dt.timedelta(seconds=300)},
        {"symbol": "OLD", "updated_at": stamp - dt.timedelta(seconds=301)},
        {"symbol": "FUTURE", "updated_at": stamp + dt.timedelta(seconds=5)},
        {"symbol": "NONE", "updated_at": None},
    ])
    assert values(S.fresh_quotes(df, AS_OF), "symbol") == ["EXACT", "FUTURE"]


def test_freshness_labels(spark):
    stamp = dt.datetime(2024, 3, 28, 19, 30)
    df = stocks(spark, [
        {"symbol": "A", "volume": 10, "updated_at": stamp - dt.timedelta(seconds=300)},
        {"symbol": "B", "volume": 10, "updated_at": stamp - dt.timedelta(seconds=299)},
        {"symbol": "C", "volume": 10, "updated_at": stamp + dt.timedelta(seconds=30)},
        {"symbol": "D", "volume": 10, "updated_at": None},
        {"symbol": "E", "volume": 10, "updated_at": stamp - dt.timedelta(hours=1)},
        {"symbol": "F", "volume": None, "updated_at": stamp},
    ])
    out = Rp.active_stocks(df, AS_OF)
    assert values(out, "freshness") == ["stale", "fresh", "fresh", "very_stale", "very_stale"]
    assert values(out, "rank", "rank") == [1, 2, 3, 4, 5]


def test_top_losers_skip_null_and_nan_and_break_ties_by_symbol(spark):
    df = stocks(spark, [{"symbol": s, "change_percent": c} for s, c in
                        [("B", -2.0), ("A", -2.0), ("N", None), ("X", float("nan")), ("U", 3.0)]])
    out = Rp.top_losers(df, 3)
    assert [(r["rank"], r["symbol"]) for r in out.orderBy("rank").collect()] == [(1, "A"), (2, "B"), (3, "U")]


def test_top_movers_ties_equal_and_opposite(spark):
    df = stocks(spark, [{"symbol": s, "change_percent": c, "volume": 1, "price": 1.0} for s, c in
                        [("B", 5.0), ("A", -5.0), ("C", 1.0)]])
    assert values(Rp.top_movers(df, 2), "symbol", "rank") == ["A", "B"]


@pytest.mark.parametrize("close,previous,open_,expected", [
    (110.0, 100.0, 105.0, 10.0), (110.0, None, 100.0, 10.0), (110.0, -5.0, 100.0, 10.0),
    (100.0, 100.0, 90.0, None), (100.00001, 100.0, 90.0, 0.0), (110.0, None, 0.0, None),
    (0.0, 100.0, 90.0, None), (None, 100.0, 90.0, None),
])
def test_bar_change_percent(spark, close, previous, open_, expected):
    df = spark.createDataFrame([(close, previous, open_)], "c double, p double, o double")
    got = df.select(bar_change_percent(F.col("c"), F.col("p"), F.col("o")).alias("x")).first()["x"]
    assert got == expected


@pytest.mark.parametrize("volume,average,screen,refresh", [
    (201.0, 200.0, 1.0, 1.0), (107.0, 40.0, 2.67, 2.67), (1.0, 8.0, 0.13, 0.13),
    (0.0, 8.0, 0.0, None), (5.0, 0.0, None, None), (None, 8.0, None, None),
])
def test_relative_volume_variants(spark, volume, average, screen, refresh):
    df = spark.createDataFrame([(volume, average)], "v double, a double")
    row = df.select(relative_volume_screen(F.col("v"), F.col("a")).alias("s"),
                    relative_volume_refresh(F.col("v"), F.col("a")).alias("r")).first()
    assert (row["s"], row["r"]) == (screen, refresh)


def test_rounding_uses_the_exact_binary_value(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (1.00005,), (-2.675,), (0.125,)], "x double")
    got = [r["y"] for r in df.select(round_half_away(F.col("x"), 2).alias("y")).collect()]
    assert got == [1.0, 2.67, 1.0, -2.67, 0.13]


def test_quote_change_percent_keeps_vendor_value(spark):
    df = spark.createDataFrame([(0.0, 11.0, 10.0), (None, 11.0, 10.0), (None, 11.0, 0.0), (1.23456789, 1.0, 1.0)],
                               "c double, p double, q double")
    got = [r["x"] for r in df.select(quote_change_percent(F.col("c"), F.col("p"), F.col("q")).alias("x")).collect()]
    assert got == [0.0, 10.0, None, 1.23456789]


@pytest.mark.parametrize("text,expected", [
    ("12.5abc", 12.5), ("1,234", 1.0), ("0.00", None), ("-.5e1x", -5.0), ("NaN", None), ("Infinity", None),
    ("", None), ("  7", 7.0), ("+3.", 3.0), ("1e", 1.0), ("abc", None), (None, None),
])
def test_lenient_number(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(lenient_number(F.col("t")).alias("v")).first()["v"] == expected


@pytest.mark.parametrize("ts,session,sync", [
    (dt.datetime(2024, 3, 8, 13, 30), "pre_market", False),   # 08:30 New York, winter time
    (dt.datetime(2024, 3, 11, 13, 30), "regular", False),     # 09:30 New York, first day of summer time
    (dt.datetime(2024, 1, 13, 0, 30), "after_hours", False),  # Friday 19:30 New York
    (dt.datetime(2024, 1, 15, 15, 0), "closed", False),       # a listed holiday
    (dt.datetime(2024, 1, 16, 11, 15), "pre_market", True),   # 06:15 New York
    (dt.datetime(2024, 1, 17, 1, 0), "closed", False),        # 20:00 New York
])
def test_market_session(spark, ts, session, sync):
    ticks = spark.createDataFrame([(1, ts)], "seq bigint, ts timestamp")
    holidays = spark.createDataFrame([(dt.date(2024, 1, 15), "Holiday"), (dt.date(2024, 1, 15), "Holiday")],
                                     "holiday_date date, holiday_name string")
    row = C.with_market_session(ticks, "ts", holidays).first()
    assert (row["session"], row["sync_hour"]) == (session, sync)


def test_previous_weekday_ignores_holidays(spark):
    days = [dt.date(2024, 1, 16), dt.date(2024, 1, 15), dt.date(2024, 1, 14), dt.date(2024, 1, 13)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r["p"] for r in df.select(C.previous_weekday(F.col("d")).alias("p")).collect()]
    assert got == [dt.date(2024, 1, 15), dt.date(2024, 1, 12), dt.date(2024, 1, 12), dt.date(2024, 1, 12)]


def test_upsert_sends_nulls_and_keeps_unsent_columns(spark):
    stored = stocks(spark, [{"symbol": "A", "name": "Old", "open": 1.0, "close": 2.0, "price": 3.0},
                            {"symbol": "B", "name": "Kept", "price": 4.0}])
    update = stocks(spark, [{"symbol": "A", "name": None, "price": 5.0}, {"symbol": "C", "name": "New", "price": 6.0}])
    out = {r["symbol"]: r for r in upsert(stored, update, SCREEN_SENDS, STOCKS_COLUMNS).collect()}
    assert (out["A"]["name"], out["A"]["price"], out["A"]["open"], out["A"]["close"]) == (None, 5.0, 1.0, 2.0)
    assert (out["B"]["name"], out["B"]["price"]) == ("Kept", 4.0)
    assert (out["C"]["name"], out["C"]["open"]) == ("New", None)


def test_snapshot_as_of_takes_each_column_from_its_last_sender(spark):
    cols = ["seq", "writer"] + STOCKS_COLUMNS
    base = {c: None for c in cols}
    log = [
        {**base, "seq": 1, "writer": "refresh", "symbol": "A", "name": "N1", "price": 1.0, "open": 0.5},
        {**base, "seq": 2, "writer": "screen", "symbol": "A", "name": None, "price": 2.0},
        {**base, "seq": 3, "writer": "daily", "symbol": "B", "price": 9.0, "close": 9.0},
    ]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in log], SCHEMAS["stock_updates"])
    out = {r["symbol"]: r for r in snapshot_as_of(df).collect()}
    assert (out["A"]["name"], out["A"]["price"], out["A"]["open"]) == (None, 2.0, 0.5)
    assert out["B"]["close"] == 9.0
    early = {r["symbol"]: r for r in snapshot_as_of(df, upto_seq=1).collect()}
    assert set(early) == {"A"} and early["A"]["name"] == "N1"


def test_delta_symbols_does_not_refill_overlaps(spark):
    df = stocks(spark, [{"symbol": s, "volume": v, "change_percent": c} for s, v, c in
                        [("A", 100, 9.0), ("B", 90, -9.0), ("C", 80, 1.0), ("D", 70, 0.5)]])
    out = Rp.delta_symbols(df, 10)   # quotas 5, 3 and 2
    rows = [(r["pos"], r["symbol"], r["bucket"]) for r in out.orderBy("pos").collect()]
    assert rows == [(0, "A", "volume"), (1, "B", "volume"), (2, "C", "volume"), (3, "D", "volume")]
