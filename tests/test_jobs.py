"""Jobs that write or expose results, and the flagship screen, checked by exact round trips,
independent SQL and a brute-force computation."""

from __future__ import annotations

import datetime as dt
import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from frames import _same, assert_matches_sql, duck
from stockweave.plans import daily, reports, screening

BAR_COLUMNS = ("price", "open", "high", "low", "close", "volume", "change_percent")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_daily_bars_applies_that_days_bar_rows(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    con = duck(base)
    day = dt.date(2024, 3, 27)  # the weekday before the default as_of
    rel = con.sql(f"SELECT * FROM ({daily.BAR_ROWS_SQL}) WHERE trade_date = DATE '{day}'")
    bars = {r[1]: dict(zip(rel.columns, r)) for r in rel.fetchall()}
    stored = {r.symbol: r for r in spark.read.parquet(f"{base}/stocks.parquet").collect()}
    loaded = daily.load_daily_bars(spark, base).collect()
    by_symbol = {r.symbol: r for r in loaded}
    assert len(by_symbol) == len(loaded)
    assert set(by_symbol) == set(stored) | set(bars)
    for symbol, row in by_symbol.items():
        if symbol in bars:
            for c in BAR_COLUMNS:
                assert _same(row[c], bars[symbol][c], 1e-9), (symbol, c, row[c], bars[symbol][c])
            assert row.name is None and row.market_cap is None and row.shares_float is None
            assert row.relative_volume is None and row.updated_at == dt.datetime(2024, 3, 28, 19, 30)
        else:
            assert repr(row) == repr(stored[symbol])


def test_export_results_round_trip(spark, data_root):
    base = f"{data_root}/sf0.01"
    results = screening.request_symbols(spark, base, write=False).results
    exported = screening.export_results(spark, base)
    schema = results.schema
    parsed = exported.select(F.from_json("json", schema).alias("r")).select("r.*")
    assert sorted(map(repr, parsed.collect())) == sorted(map(repr, results.select(*schema.names).collect()))
    for row in exported.collect():
        assert list(json.loads(row.json)) == schema.names


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sql_surface_answers_like_the_reports(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    con = duck(base)
    names = {r.name for r in reports.sql_surface(spark, base).collect()}
    assert {"stocks", "active_stocks", "top_movers", "get_new_symbols", "get_watchlist_symbols",
            "get_update_stats"} <= names
    assert_matches_sql(spark.sql("SELECT * FROM active_stocks"), con, reports.ACTIVE_STOCKS_SQL)
    assert_matches_sql(spark.sql("SELECT * FROM top_movers"), con, reports.TOP_MOVERS_SQL)
    assert_matches_sql(spark.sql("SELECT * FROM get_new_symbols()"), con, reports.NEW_SYMBOLS_SQL)
    assert_matches_sql(spark.sql("SELECT * FROM get_watchlist_symbols()"), con, reports.WATCHLIST_SYMBOLS_SQL)
    assert_matches_sql(spark.sql("SELECT * FROM get_update_stats()"), con, reports.UPDATE_STATS_SQL)


def _momentum_brute_force(rows):
    """The flagship screen by hand: a missing or NaN value fails every bound; strongest movers first."""
    def number(v):
        return v is not None and not (isinstance(v, float) and math.isnan(v))

    kept = [r for r in rows
            if number(r["price"]) and 5 <= r["price"] <= 150
            and number(r["volume"]) and r["volume"] >= 10000
            and number(r["change_percent"]) and r["change_percent"] >= 2]
    kept.sort(key=lambda r: (-r["change_percent"], r["symbol"].encode("utf-8")))
    return [(i + 1, r["symbol"]) for i, r in enumerate(kept)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_momentum_screen_matches_brute_force(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    rows = pq.read_table(f"{base}/stocks.parquet").to_pylist()
    got = [(r["rank"], r["symbol"]) for r in screening.momentum_screen(spark, base).orderBy("rank").collect()]
    assert got == _momentum_brute_force(rows)
    assert got
