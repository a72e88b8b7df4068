"""Jobs over logs, runs and universes: laws that hold for any data, and rows stated by hand (made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from landed import SATURDAY, THURSDAY, folder_with, quote, response
from stockweave.operators import history as H
from stockweave.operators.sequence import nearest
from stockweave.operators.snapshot import snapshot_as_of
from stockweave.plans import history, quotes, screening, tickers

MINUTE = dt.timedelta(minutes=1)


@pytest.fixture(scope="module")
def log(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/stock_updates.parquet")


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("later, own, expected", [(False, False, [None, 1, 1, 1, 4]), (False, True, [1, 1, 1, 4, 5]), (True, False, [4, 4, 4, 5, None])])
@pytest.mark.parametrize("chunk", [1, 2, 100])
def test_nearest_values_reach_over_chunks(spark, chunk, later, own, expected):
    rows = spark.createDataFrame([("a", 1, 1), ("a", 2, None), ("a", 3, None), ("a", 4, 4), ("a", 5, 5), ("b", 3, 9)], "k string, at int, v int")
    got = nearest(rows, "k", ["at"], F.col("v"), "found", later, own, chunk).where("k = 'a'").orderBy("at").collect()
    assert [r.found for r in got] == expected


def test_versions_give_every_past_snapshot(spark, log):
    versions = H.snapshot_history(log, chunk=50)
    assert same(versions, H.snapshot_history(log))
    for seq in (1, 40, 333):
        past = versions.where((F.col("from_seq") <= seq) & (F.col("to_seq").isNull() | (F.col("to_seq") > seq))).drop("from_seq", "to_seq")
        assert same(past, snapshot_as_of(log, seq).select(*past.columns))


def test_spells_do_not_depend_on_chunks(spark, log):
    spells = H.screen_entries(log, history.MOMENTUM)
    assert spells.count() > 0 and same(spells, H.screen_entries(log, history.MOMENTUM, chunk=3))
    everything = H.screen_entries(log, H.Bounds())
    assert everything.where("left_seq is null").count() == everything.count() == log.select("symbol").distinct().count()


def test_freshness_at_its_limits(spark):
    open_at = dt.datetime(2024, 3, 28, 13, 30)  # 09:30 in New York
    updates = [{"seq": i, "writer": "refresh", "symbol": s, "updated_at": open_at + at} for i, (s, at) in enumerate([
        ("AAA", -5 * MINUTE), ("AAA", 7 * MINUTE), ("BBB", 0 * MINUTE), ("GONE", 0 * MINUTE)])]
    base = folder_with(spark, stock_updates=updates, stock_tickers=[{"symbol": s} for s in ("AAA", "BBB", "CCC")])
    rows = history.freshness_history(spark, base).orderBy("as_of").collect()
    assert len(rows) == 79
    assert [tuple(r)[1:] for r in rows[:4]] == [(1, 1, 0, 1, 150.0), (0, 2, 0, 1, 450.0), (1, 1, 0, 1, 390.0), (0, 2, 0, 1, 690.0)]
    assert tuple(rows[-1])[1:5] == (0, 0, 2, 1)


def test_refreshing_page_by_page_equals_refreshing_all(spark):
    runs = [response(1, "refresh-1", [quote("AAA", 11.0), quote("CCC", 12.0), quote("OFF", 1.0)]), response(2, "refresh-2", [quote("AAA", 99.0)], SATURDAY)]
    base = folder_with(spark, stock_tickers=[{"symbol": s} for s in ("AAA", "BBB", "CCC")], provider_responses=runs, stocks=[{"symbol": "OFF", "price": 5.0}])
    summary = {}
    rows = quotes.refresh_pages(spark, base, page_size=2, summary=summary).orderBy("symbol").collect()
    assert [tuple(r) for r in rows] == [(0, "AAA", "refresh-1", 11.0, THURSDAY), (0, "BBB", None, None, None), (1, "CCC", "refresh-1", 12.0, THURSDAY)]
    assert sorted(map(tuple, summary["refresh_pages"].collect())) == [(0, 2, 1, 1), (1, 1, 1, 0)]
    assert {r.symbol: r.price for r in summary["snapshot"].collect()} == {"AAA": 11.0, "CCC": 12.0, "OFF": 5.0}
    assert [r.symbol for r in quotes.refresh_pages(spark, base, page_size=2, page=1, summary=summary).collect()] == ["CCC"]
    assert {r.symbol: r.price for r in summary["snapshot"].collect()} == {"CCC": 12.0, "OFF": 5.0}


def test_a_broken_download_retires_nothing(spark):
    def page(seq, run, number, symbols, more=None):
        listed = [{"ticker": s, "name": n, "market": "stocks", "primary_exchange": "XNYS", "active": active} for s, n, active in symbols]
        return response(seq, run, {"results": listed, "next_url": more}, provider="listings", page=number)

    stored = [{"symbol": s, "security_name": s, "exchange": "NYSE"} for s in ("SAME", "OTHER", "GONE", "ASLEEP")]
    whole = page(1, "tickers-1", 0, [("SAME", "SAME", True), ("OTHER", "New name", True), ("ADDED", "x", True), ("ASLEEP", "x", False)])
    broken = page(2, "tickers-2", 0, [("SAME", "SAME", True)], "next page")
    rows = tickers.universe_changes(spark, folder_with(spark, stock_tickers=stored, provider_responses=[whole, broken]))
    assert {(r.run_id, r.symbol, r.change, r.new_name) for r in rows.collect()} == {
        ("tickers-1", "OTHER", "changed", "New name"), ("tickers-1", "ADDED", "added", "x"), ("tickers-1", "GONE", "delisted", None), ("tickers-1", "ASLEEP", "ineligible", None)}
    assert tickers.universe_changes(spark, folder_with(spark, stock_tickers=stored, provider_responses=[broken])).count() == 0


def test_explained_screens_count_what_each_bound_rejects(spark):
    rows = [{"symbol": s, "price": p, "volume": v, "relative_volume": r} for s, p, v, r in (("IN", 9.0, 5, 0.0), ("CHEAP", 1.0, 5, 0.0), ("BOTH", 1.0, 0, None))]
    summary = {}
    got = screening.explain_screen(spark, folder_with(spark, stocks=rows), screening.S.Bounds(price_min=5, volume_min=1, relative_volume_min=0), summary)
    assert {r.symbol: (r.matched, r.outside, r.missing) for r in got.collect()} == {
        "IN": (True, [], []), "CHEAP": (False, ["price_min"], []), "BOTH": (False, ["price_min", "volume_min"], ["relative_volume_min"])}
    assert sorted(map(tuple, summary["bound_effects"].collect())) == [("price_min", 2, 1), ("relative_volume_min", 1, 0), ("volume_min", 1, 0)]
