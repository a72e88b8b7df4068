"""List and market screens, ranks over many partitions, and streams that meet unreadable state."""

import os

import pytest
from pyspark.sql import functions as F

from stockweave.operators.ranking import global_rank
from stockweave.operators.watchlists import add_watchlist_entries
from stockweave.plans import daily, quotes, screening, snapshots, tickers, watch
from stockweave.session import checkpoint_root
from stockweave.streaming.snapshot import SnapshotLog


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"


def test_a_long_list_is_screened_to_its_end(spark, base):
    known = [r.symbol for r in screening.lookup_symbols(spark, base).select("symbol").collect()]
    asked = [f"none{i}" for i in range(599)] + known[:1]  # made-up symbols before a stored one
    assert screening.lookup_symbols(spark, base, symbols=asked).count() == 1
    assert screening.screen_symbols(spark, base, symbols=asked, limit=1000).select("symbol").collect() == [(known[0],)]
    stats = screening.request_symbols(spark, base, symbols=asked, write=False).stats.first()
    assert stats.symbols_checked == 600
    assert screening.cache_misses(spark, base, symbols=asked).count() == 599


def test_a_screen_leaves_a_report(spark, base):
    folder = f"{checkpoint_root(spark)}/reports/screen".removeprefix("file:")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    rows = screening.screen_symbols(spark, base).count()
    (new,) = set(os.listdir(folder)) - before
    report = spark.read.parquet(f"{folder}/{new}").first()
    assert report.symbols_matched == rows > 0 and report.source == "hybrid"


def test_the_enriched_row_wins(spark, base):
    rows = screening.combine_results(spark, base)
    assert rows.count() == rows.select("symbol").distinct().count()
    stored = screening.lookup_symbols(spark, base).select("symbol")
    assert rows.where("origin = 'enriched'").join(stored, "symbol").count() > 0
    ranked = screening.limit_results(spark, base, limit=5).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("realtime", [False, True])
def test_a_market_screen_has_one_row_per_symbol(spark, base, realtime):
    rows = screening.screen_market(spark, base, realtime=realtime)
    assert rows.count() == rows.select("symbol").distinct().count()


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_ranks_over_many_partitions(spark, adaptive):
    usual = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        rows = spark.range(300_000, numPartitions=7).select("id", (F.xxhash64("id") % 1000).alias("volume"))
        ranked = global_rank(rows, [F.desc("volume"), F.asc("id")]).cache()
        seen = ranked.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
        assert tuple(seen) == (300_000, 300_000, 1, 300_000)
        after = ranked.select((F.col("rank") + 1).alias("rank"), F.col("volume").alias("v"), F.col("id").alias("i"))
        assert ranked.join(after, "rank").where("volume > v or (volume = v and id < i)").count() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", usual)


def test_a_day_without_bars_has_a_summary(spark, base):
    (row,) = daily.daily_summary(spark, base, "1999-01-04").collect()
    assert row.bars_received == row.updated == row.skipped == 0 and row.universe_size > 0


def test_an_unreadable_log_raises(spark, tmp_path):
    log = SnapshotLog(spark, str(tmp_path), None)
    assert log.written("updates") == {}
    (tmp_path / "log").mkdir()
    (tmp_path / "log" / "part-0.parquet").write_text("deliberately not a Parquet file")
    with pytest.raises(Exception):
        log.written("updates")


@pytest.mark.parametrize("job, kind", [
    (quotes.refresh_full, "refresh_summary"), (quotes.refresh_delta, "refresh_summary"), (daily.load_daily_bars, "daily_summary"),
    (tickers.sync_tickers, "ticker_summary"), (snapshots.bulk_load, "bulk_load")])
def test_load_jobs_leave_a_report(spark, base, job, kind):
    folder = f"{checkpoint_root(spark)}/reports/{kind}".removeprefix("file:")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    assert job(spark, base).count() > 0
    (new,) = set(os.listdir(folder)) - before
    assert spark.read.parquet(f"{folder}/{new}").count() >= (kind != "bulk_load")


def test_anonymous_entries_added_twice_have_their_own_ids(spark, base):
    entries = spark.createDataFrame([(None, "AAA"), (None, "AAA"), ("u1", "AAA")], "user_id string, symbol string")
    once = watch.add_watchlist_entries(spark, base, entries=entries)
    twice = add_watchlist_entries(once, entries, watch.DEFAULT_AS_OF)
    added = twice.where("symbol = 'AAA'")
    assert added.count() == 5 and added.select("id").distinct().count() == 5
