"""Refresh jobs, streams and stored tables against rows stated by hand (all made up)."""

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from landed import SATURDAY, THURSDAY, add, folder_with, frame, quote, response
from stockweave.operators.reports import delta_symbols
from stockweave.plans import feeds, quotes, reports, screening
from stockweave.sources.stored import StoredTable
from stockweave.streaming import snapshot as SS

HOUR = dt.timedelta(hours=1)


def stock(symbol, price=10.0, volume=500, change=0.5, at=THURSDAY - 24 * HOUR, **more):
    return {"symbol": symbol, "price": price, "volume": volume, "change_percent": change, "updated_at": at, **more}


def by_symbol(rows, *columns):
    return {r.symbol: tuple(r[c] for c in columns) for r in rows.collect()}


def test_a_stored_table_changes_in_one_step_for_all_sessions(spark):
    folder = tempfile.mkdtemp(prefix="stockweave-stored-")
    table = StoredTable(spark, "movers", folder)
    with pytest.raises(LookupError):
        table.read()
    table.replace(spark.range(3))
    old = table.read()
    with pytest.raises(Exception):
        table.replace(spark.range(5).select(F.raise_error(F.lit("deliberate failure")).alias("id")))
    other = StoredTable(spark.newSession(), "movers", folder)
    assert other.read().count() == 3 and table.versions() == [1]
    other.replace(spark.range(5))
    assert (table.read().count(), table.read(1).count(), old.count()) == (5, 3, 3)


def test_top_movers_are_stored_for_other_sessions(spark):
    base = folder_with(spark, stocks=[stock("AAA", change=1.0), stock("BBB", change=-7.0), stock("CCC", change=None)])
    assert [tuple(r) for r in reports.refresh_top_movers(spark, base).orderBy("rank").collect()] == [(1, "BBB", -7.0), (2, "AAA", 1.0)]
    assert [r.symbol for r in StoredTable(spark.newSession(), "top_movers").read().orderBy("rank").collect()] == ["BBB", "AAA"]


def test_the_active_stocks_view_follows_its_table(spark):
    base = folder_with(spark, stocks=[stock(s, volume=v) for s, v in (("AAA", 0), ("AAB", 0), ("B", 0), ("CCC", 90), ("DDD", None), ("EEE", -4))])
    reports.sql_surface(spark, base).collect()
    ranks = "SELECT symbol, rank FROM active_stocks ORDER BY rank"
    assert [tuple(r) for r in spark.sql(ranks).collect()] == [("CCC", 1), ("AAA", 2), ("AAB", 3), ("B", 4), ("EEE", 5)]
    frame(spark, "stocks", [stock("CCC", volume=1), stock("NEW", volume=2)]).createOrReplaceTempView("stocks")
    assert [tuple(r) for r in spark.sql(ranks).collect()] == [("NEW", 1), ("CCC", 2)]


def test_pages_deep_in_the_universe_read_the_numbered_copy(spark, monkeypatch):
    base = folder_with(spark, stock_tickers=[{"symbol": s} for s in ["", *(f"S{i:03d}" for i in range(99))]])
    near = [[tuple(r) for r in reports.universe_page(spark, base, 30, at).orderBy("pos").collect()] for at in (0, 30, 90)]
    assert near[0][0] == (1, "S000") and near[2] == [(i, f"S{i - 1:03d}") for i in range(90, 100)]
    monkeypatch.setattr(reports, "HEAD_POSITIONS", 0)
    assert [[tuple(r) for r in reports.universe_page(spark, base, 30, at).orderBy("pos").collect()] for at in (0, 30, 90)] == near


def test_a_full_refresh_applies_open_runs_in_order_and_counts_them(spark):
    base = folder_with(
        spark, stocks=[stock("AAA", close=9.0, day_volume=7), stock("OLD")],
        provider_responses=[
            response(1, "refresh-1", [quote("AAA", 11.0), quote("BBB", 20.0), quote("ZERO", 0)], THURSDAY),
            response(2, "refresh-1", None, THURSDAY + HOUR, "fallback", None),
            response(3, "refresh-2", [quote("AAA", 12.0)], THURSDAY + 2 * HOUR),
            response(4, "refresh-3", [quote("AAA", 99.0)], SATURDAY),
            response(5, "screen-1", [quote("AAA", 77.0)], THURSDAY)])
    summary = {}
    got = by_symbol(quotes.refresh_full(spark, base, summary=summary), "price", "close", "day_volume", "updated_at")
    assert got == {"AAA": (12.0, None, 7, THURSDAY + 2 * HOUR), "BBB": (20.0, None, None, THURSDAY + HOUR), "OLD": (10.0, None, None, THURSDAY - 24 * HOUR)}
    assert sorted(map(tuple, summary["refresh_summary"].collect())) == [("refresh-1", 3, 2, 1), ("refresh-2", 1, 1, 0)]
    assert by_symbol(quotes.refresh_full(spark, base, force=True), "price")["AAA"] == (99.0,)


def test_a_delta_refresh_counts_the_active_symbols(spark):
    base = folder_with(
        spark, stocks=[stock("BIG", volume=900), stock("MID", volume=800), stock("LOW", volume=1)],
        provider_responses=[response(1, "refresh-1", [quote("BIG", 11.0), quote("LOW", 12.0)]), response(2, "screen-1", [quote("MID", 50.0)])])
    summary = {}
    got = by_symbol(quotes.refresh_delta(spark, base, n=4, as_of=THURSDAY, summary=summary), "price", "updated_at")
    # Two by volume, then the strongest gainer, which is BIG again: symbols break ties.
    assert got == {"BIG": (11.0, THURSDAY), "MID": (10.0, THURSDAY - 24 * HOUR), "LOW": (10.0, THURSDAY - 24 * HOUR)}
    assert [tuple(r) for r in summary["refresh_summary"].collect()] == [("refresh-1", 2, 1, 1)]


def test_without_a_run_jobs_use_the_stored_rows_alone(spark):
    stocks = [stock("AAA"), stock("BBB")]
    screens = [response(i, f"screen-{i}", [quote("AAA", 50.0 + i)]) for i in (1, 2)]
    refreshes = [response(i, f"refresh-{i}", [quote("AAA", 50.0 + i)]) for i in (1, 2)]
    no_refresh, no_screen = (folder_with(spark, stocks=stocks, provider_responses=r) for r in (screens, refreshes))
    assert by_symbol(quotes.refresh_delta(spark, no_refresh, as_of=THURSDAY), "price") == {"AAA": (10.0,), "BBB": (10.0,)}
    asked = ["AAA", "CCC"]
    for realtime, found in ((False, ["AAA"]), (True, [])):
        rows = screening.screen_symbols(spark, no_screen, symbols=asked, realtime=realtime, as_of=THURSDAY)
        assert [r.symbol for r in rows.collect()] == found
    assert screening.combine_results(spark, no_screen).count() == screening.limit_results(spark, no_screen).count() == 0


def test_a_list_screen_merges_stored_and_vendor_rows(spark):
    base = folder_with(
        spark, stocks=[stock("AAA", price=10.0), stock("LOW", price=1.0)],
        provider_responses=[response(1, "screen-1", [quote("AAA", 11.0), quote("NEW", 30.0), quote("LOW", 2.0)], requested_symbols=["NEW", "AAA", "LOW"])])
    request = screening.request_symbols(spark, base, bounds=screening.S.Bounds(price_min=5), as_of=THURSDAY)
    assert [tuple(r) for r in request.results.select("rank", "symbol", "origin", "price").orderBy("rank").collect()] == [
        (1, "AAA", "cached", 10.0), (2, "NEW", "enriched", 30.0)]
    assert by_symbol(request.snapshot, "price") == {"AAA": (10.0,), "LOW": (2.0,), "NEW": (30.0,)}
    rows = [tuple(r) for r in screening.limit_results(spark, base).orderBy("rank").collect()]
    assert rows == [(1, "NEW", "enriched"), (2, "AAA", "enriched"), (3, "LOW", "enriched")]


def test_a_market_screen_tops_up_from_the_candidates(spark):
    base = folder_with(
        spark, stocks=[stock("AAA", price=10.0), stock("LOW", price=1.0)],
        provider_responses=[response(1, "screen-1", [{"symbol": "NEW"}, {"ticker": "AAA"}, {"symbol": "CHEAP"}], provider="candidates"),
                            response(2, "screen-1", [quote("NEW", 30.0), quote("AAA", 12.0), quote("CHEAP", 2.0)])])
    rows = screening.screen_market(spark, base, bounds=screening.S.Bounds(price_min=5), as_of=THURSDAY).orderBy("rank")
    assert [tuple(r) for r in rows.select("symbol", "origin", "price", "source").collect()] == [
        ("AAA", "cached", 10.0, "hybrid"), ("NEW", "enriched", 30.0, "hybrid")]
    rows = screening.screen_market(spark, base, bounds=screening.S.Bounds(price_min=5), limit=1)
    assert [tuple(r) for r in rows.select("symbol", "source").collect()] == [("AAA", "cache")]


def test_candidates_come_from_the_main_venues_within_the_bounds(spark):
    universe = [("BBB", "NYSE", 10.0), ("AAA", "NASDAQ", 20.0), ("AAA", "NASDAQ", 20.0), ("OTC1", "OTC", 10.0), ("CCC", "NYSE", None), ("DDD", "NYSE", 4.0)]
    base = folder_with(spark, vendor_universe=[{"symbol": s, "exchange": e, "price": p} for s, e, p in universe])
    rows = screening.discover_candidates(spark, base, bounds=screening.S.Bounds(price_min=5, market_cap_min=0))
    assert sorted(map(tuple, rows.collect())) == [(0, "AAA"), (1, "BBB")]
    assert sorted(map(tuple, screening.discover_candidates(spark, base, limit=1).collect())) == [(0, "AAA"), (1, "BBB")]


def test_text_numbers_are_read_to_their_first_odd_sign(spark):
    record = {"symbol": "AAA", "close": "12.5abc", "open": "1,234", "high": "NaN", "low": "", "volume": None, "percent_change": "-3"}
    base = folder_with(spark, provider_responses=[response(1, "refresh-1", record, provider="fallback")])
    rows = {r.field: (r.raw, r.value) for r in feeds.clean_numeric_columns(spark, base).collect()}
    assert {k: v for k, (_, v) in rows.items()} == {"close": 12.5, "open": 1.0, "high": None, "low": None, "volume": None, "percent_change": -3.0}


def test_listing_pages_count_up_to_the_first_failed_one(spark):
    def page(seq, run, number, status=200, body=None):
        return response(seq, run, body or {"results": [{"ticker": f"{run[-1]}{number}{x}", "active": True} for x in "ab"]}, provider="listings", page=number, status=status)

    base = folder_with(spark, provider_responses=[
        page(1, "tickers-1", 0), page(2, "tickers-1", 1, 500), page(3, "tickers-1", 2),  # the middle page failed
        page(4, "tickers-2", 0, 500), page(5, "tickers-2", 1), page(6, "tickers-2", 0), page(7, "tickers-2", 2, body="{cut"),  # a retry mends page 0
        page(8, "tickers-3", 1)])  # no first page
    rows = feeds.ticker_listings(spark, base).select("run_id", "page", "pos", "ticker", "active").collect()
    assert sorted(map(tuple, rows)) == [("tickers-1", 0, 0, "10a", True), ("tickers-1", 0, 1, "10b", True)] + [
        ("tickers-2", p, i, f"2{p}{x}", True) for p in (0, 1) for i, x in enumerate("ab")]
    assert feeds.ticker_listings(spark, base, max_pages=1).count() == 4


@pytest.mark.parametrize("compact_every", [1, 20])
def test_the_snapshot_stream_applies_newer_updates_only(spark, compact_every):
    base = folder_with(spark, stocks=[stock("AAA", close=9.0), stock("NEWER", at=THURSDAY + 9 * HOUR), stock("NEVER", at=None)])
    state = tempfile.mkdtemp(prefix="stockweave-stream-state-")

    def run():
        rows = SS.stream_snapshot(spark, base, checkpoint=f"{state}/ck", output=f"{state}/out", compact_every=compact_every)
        return by_symbol(rows, "price", "close", "updated_at")

    add(spark, base, "provider_responses", [
        response(1, "refresh-1", [quote("AAA", 11.0), quote("NEWER", 1.0), quote("NEVER", 5.0)], THURSDAY),
        response(2, "refresh-2", [quote("AAA", 12.0)], THURSDAY - HOUR)])  # landed later, but fetched earlier
    newer = (10.0, None, THURSDAY + 9 * HOUR)
    assert run() == {"AAA": (11.0, None, THURSDAY), "NEWER": newer, "NEVER": (5.0, None, THURSDAY)}
    add(spark, base, "provider_responses", [response(3, "refresh-3", [quote("AAA", 13.0), quote("BBB", 20.0)], THURSDAY)])
    expected = {"AAA": (13.0, None, THURSDAY), "NEWER": newer, "NEVER": (5.0, None, THURSDAY), "BBB": (20.0, None, THURSDAY)}
    assert run() == expected and run() == expected
    written = sum(spark.read.parquet(p).count() for p in SS.SnapshotLog(spark, f"{state}/out", None).written("updates").values())
    assert written == 5  # a batch writes the symbols it priced, whatever the size of the snapshot


def test_the_delta_stream_follows_the_active_symbols(spark):
    base = folder_with(spark, stocks=[stock("AAA", volume=900), stock("BBB", volume=800), stock("CCC", volume=700)])
    asked = [quote("AAA", 11.0, volume=1), quote("BBB", 12.0, volume=850), quote("CCC", 13.0, volume=750)]
    for seq in (1, 2):  # both runs bring all symbols; with n = 2 only the one with the highest volume is refreshed
        add(spark, base, "provider_responses", [response(seq, f"refresh-{seq}", asked, THURSDAY + seq * HOUR)])
    got = by_symbol(SS.stream_delta_refresh(spark, base, n=2, max_files_per_trigger=1, spare=1), "price", "volume")
    assert got == {"AAA": (11.0, 1), "BBB": (12.0, 850), "CCC": (10.0, 700)}


def test_held_active_symbols_stay_exact(spark):
    r = random.Random(3)
    stocks = [stock(f"S{i:02d}", volume=r.choice([None, r.randrange(50)]), change=r.choice([None, float("nan"), float(r.randrange(-9, 9))])) for i in range(60)]
    log = SS.SnapshotLog(spark, tempfile.mkdtemp(prefix="stockweave-log-"), frame(spark, "stocks", stocks))
    active = SS.ActiveSymbols(log, 10, 3)
    for batch in range(6):
        wanted = {x.symbol for x in active.wanted(batch).collect()}
        assert wanted == {x.symbol for x in delta_symbols(log.snapshot(), 10).collect()}
        rows = [(s, float(batch), r.randrange(50), float(r.randrange(-9, 9)), THURSDAY + batch * HOUR) for s in sorted(wanted) if r.random() < 0.4]
        updates = spark.createDataFrame(rows, "symbol string, price double, volume bigint, change_percent double, updated_at timestamp")
        rest = [F.lit(None).cast(SS.STOCK_TYPES.get(c, "string")).alias(c) for c in SS.UPDATE_COLUMNS if c not in updates.columns and c != "run_order"]
        active.follow(log.add(batch, updates.select("*", *rest, F.lit(batch).cast("bigint").alias("run_order"))))
    assert 1 < active.reads < 6
