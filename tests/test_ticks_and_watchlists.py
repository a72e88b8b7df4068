"""Tick session statistics and watchlist jobs on small rows built here, checked against
brute-force Python computations and exact expectations."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

from stockweave.operators import ticks as T
from stockweave.operators import watchlists as W
from stockweave.sources.tables import SCHEMAS, STOCKS_COLUMNS

UTC = dt.timezone.utc


def tick_rows():
    """Made-up ticks around 2024-03-28 (a Thursday, EDT = UTC-4) and the 2024-03-29 holiday."""
    day = dt.datetime(2024, 3, 28)
    rows = [
        # seq, ts, symbol, price, volume
        (1, day + dt.timedelta(hours=13, minutes=31), "AAA", 10.0, 100),   # regular 09:31 NY
        (2, day + dt.timedelta(hours=13, minutes=45), "AAA", 12.0, 300),   # regular
        (2, day + dt.timedelta(hours=13, minutes=45), "AAA", 12.0, 300),   # redelivered copy
        (3, day + dt.timedelta(hours=14), "AAA", 11.0, 0),                  # zero volume: no trade
        (4, day + dt.timedelta(hours=14, minutes=5), "AAA", None, 50),     # NULL price: no trade
        (5, day + dt.timedelta(hours=8, minutes=15), "AAA", 9.0, 10),      # pre-market 04:15 NY
        (6, day + dt.timedelta(hours=21), "AAA", 13.0, 5),                  # after hours 17:00 NY
        (7, day + dt.timedelta(hours=2), "AAA", 8.0, 5),                    # 22:00 NY the day before: closed
        (8, day + dt.timedelta(days=1, hours=14), "AAA", 9.0, 5),          # Good Friday holiday
        (9, day + dt.timedelta(hours=13, minutes=40), "aaa ", -1.0, 10),   # mistyped symbol, negative price
    ]
    return rows


def brute_force(rows, holidays):
    ny = dt.timezone(dt.timedelta(hours=-4))
    unique = {r[0]: r for r in rows}.values()
    groups = defaultdict(list)
    for seq, ts, sym, price, vol in unique:
        local = ts.replace(tzinfo=UTC).astimezone(ny)
        d = local.date()
        m = local.hour * 60 + local.minute
        if d.weekday() >= 5 or d in holidays:
            continue
        session = ("pre_market" if 240 <= m < 570 else "regular" if 570 <= m < 960
                   else "after_hours" if 960 <= m < 1200 else None)
        if session:
            groups[(sym, d, session)].append((ts, price, vol))
    out = {}
    for key, ticks in groups.items():
        trades = [(p, v) for _, p, v in ticks if p is not None and v is not None and p > 0 and v > 0]
        vol = sum(v for _, v in trades)
        out[key] = (len(ticks), vol, sum(p * v for p, v in trades) / vol if vol else None)
    return out


def test_session_vwap_matches_brute_force(spark):
    rows = tick_rows()
    ticks = spark.createDataFrame(rows, SCHEMAS["quote_ticks"])
    holidays = spark.createDataFrame([(dt.date(2024, 3, 29), "Good Friday")], SCHEMAS["us_market_holidays"])
    got = {(r.symbol, r.trade_date, r.session): (r.ticks, r.volume, r.vwap)
           for r in T.session_vwap(ticks, holidays).collect()}
    assert got == brute_force(rows, {dt.date(2024, 3, 29)})
    assert got[("AAA", dt.date(2024, 3, 28), "regular")] == (4, 400, 11.5)
    assert got[("aaa ", dt.date(2024, 3, 28), "regular")] == (1, 0, None)


def test_tick_volume_check_flags_gaps(spark):
    ticks = spark.createDataFrame(tick_rows(), SCHEMAS["quote_ticks"])
    holidays = spark.createDataFrame([(dt.date(2024, 3, 29), "Good Friday")], SCHEMAS["us_market_holidays"])
    written = dt.datetime(2024, 3, 28, 19, 30)
    stocks = stocks_frame(spark, [
        {"symbol": "AAA", "volume": 430, "price": 12.0, "updated_at": written},   # ticks traded 415 that day
        {"symbol": "aaa ", "volume": 10, "updated_at": written},                   # no traded tick
        {"symbol": "ZZZ", "volume": None, "updated_at": written},                  # nothing stored to check
        {"symbol": "NEW", "volume": 5},                                            # never written: left out
    ])
    got = {r.symbol: r for r in T.tick_volume_check(stocks, ticks, holidays).collect()}
    assert set(got) == {"AAA", "aaa ", "ZZZ"}
    aaa = got["AAA"]
    assert (aaa.tick_volume, aaa.regular_volume, aaa.regular_vwap, aaa.volume_gap) == (415, 400, 11.5, False)
    assert got["aaa "].volume_gap is True and got["aaa "].tick_volume == 0
    assert got["ZZZ"].volume_gap is None
    assert T.tick_volume_check(stocks, ticks, holidays, tolerance=0.01).where("symbol = 'AAA'").first().volume_gap


def watchlist_frames(spark):
    # Made-up user ids and entries.
    lists = spark.createDataFrame([
        ("w1", "u1", "AAA", dt.datetime(2024, 3, 1)), ("w2", "u1", "BBB", dt.datetime(2024, 3, 1)),
        ("w3", "u1", "CCC", dt.datetime(2024, 3, 1)), ("w4", "u2", "AAA", dt.datetime(2024, 3, 2)),
        ("w5", "gone", "AAA", dt.datetime(2024, 3, 2)), ("w6", None, "AAA", dt.datetime(2024, 3, 3)),
        ("w7", "u1", "AAA", dt.datetime(2024, 3, 4)),
    ], SCHEMAS["watchlists"])
    deleted = spark.createDataFrame([("gone", dt.datetime(2024, 3, 5))], SCHEMAS["deleted_users"])
    return lists, deleted


def stocks_frame(spark, rows):
    """A stocks table from partial rows (dicts); missing columns are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in STOCKS_COLUMNS) for r in rows], SCHEMAS["stocks"])


def test_stale_watchlists_counts_each_symbol_once(spark):
    lists, deleted = watchlist_frames(spark)
    as_of = dt.datetime(2024, 3, 28, 19, 30)
    stocks = stocks_frame(spark, [
        {"symbol": "AAA", "updated_at": as_of - dt.timedelta(seconds=299)},
        {"symbol": "BBB", "updated_at": as_of - dt.timedelta(minutes=30)},
    ])
    got = {r.user_id: r.asDict() for r in W.stale_watchlists(lists, deleted, stocks, as_of).collect()}
    assert set(got) == {"u1", "u2"}
    assert got["u1"] == {"user_id": "u1", "watched": 3, "fresh": 1, "stale": 1, "very_stale": 0,
                         "unquoted": 1, "needs_refresh": 2}
    assert got["u2"]["needs_refresh"] == 0


def test_added_entries_have_stable_distinct_ids(spark):
    lists, _ = watchlist_frames(spark)
    entries = spark.createDataFrame(
        [("u1", "AAA"), ("u1", "DDD"), ("u1", "DDD"), (None, "AAA"), (None, "AAA"), (None, "EEE")],
        "user_id string, symbol string")
    out = W.add_watchlist_entries(lists, entries, "2024-03-28 19:30:00")
    first = sorted(map(repr, out.collect()))
    assert first == sorted(map(repr, out.collect()))
    added = out.where("id NOT LIKE 'w%'").collect()
    assert sorted((r.user_id or "", r.symbol) for r in added) == [("", "AAA"), ("", "AAA"), ("", "EEE"), ("u1", "DDD")]
    ids = [r.id for r in added]
    assert len(set(ids)) == len(ids)
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-5[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", i) for i in ids)
