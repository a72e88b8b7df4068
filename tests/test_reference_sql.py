"""Each job against an independent statement of its result in SQL, run by DuckDB.

The SQL lives beside each job (``*_SQL`` constants in :mod:`stockweave.plans`); both sides read
the same Parquet files, at a regular scale and on the deliberately dirty ``odd`` copy.
"""

from __future__ import annotations

import pytest

from frames import assert_matches_sql, duck
from stockweave.plans import calendar, daily, feeds, history, quotes, reports, screening, snapshots, ticks, tickers, watch

# (job, reference SQL) pairs, each at the job's default parameters.
CASES = [
    (reports.active_stocks, reports.ACTIVE_STOCKS_SQL),
    (reports.update_stats, reports.UPDATE_STATS_SQL),
    (reports.watchlist_symbols, reports.WATCHLIST_SYMBOLS_SQL),
    (reports.new_symbols, reports.NEW_SYMBOLS_SQL),
    (reports.top_volume, reports.TOP_VOLUME_SQL),
    (reports.top_gainers, reports.TOP_GAINERS_SQL),
    (reports.top_losers, reports.TOP_LOSERS_SQL),
    (reports.top_movers, reports.TOP_MOVERS_SQL),
    (reports.universe_page, reports.UNIVERSE_PAGE_SQL),
    (reports.delta_symbols, reports.DELTA_SYMBOLS_SQL),
    (daily.valid_symbols, daily.VALID_SYMBOLS_SQL),
    (daily.previous_closes, daily.PREVIOUS_CLOSES_SQL),
    (feeds.daily_bars, daily.DAILY_BARS_SQL),
    (daily.bars_in_universe, daily.BARS_IN_UNIVERSE_SQL),
    (daily.attach_previous_close, daily.ATTACH_PREVIOUS_CLOSE_SQL),
    (daily.bar_change_percent, daily.BAR_CHANGE_PERCENT_SQL),
    (daily.bar_rows, daily.BAR_ROWS_SQL),
    (daily.daily_change_history, daily.DAILY_CHANGE_HISTORY_SQL),
    (daily.bar_relative_volume, daily.BAR_RELATIVE_VOLUME_SQL),
    (daily.daily_summary, daily.DAILY_SUMMARY_SQL),
    (feeds.unwrap_responses, feeds.UNWRAP_RESPONSES_SQL),
    (feeds.latest_per_symbol, feeds.LATEST_PER_SYMBOL_SQL),
    (feeds.primary_quotes, feeds.PRIMARY_QUOTES_SQL),
    (feeds.fallback_quotes, feeds.FALLBACK_QUOTES_SQL),
    (feeds.company_profiles, feeds.COMPANY_PROFILES_SQL),
    (feeds.candidate_symbols, feeds.CANDIDATE_SYMBOLS_SQL),
    (feeds.ticker_listings, feeds.TICKER_LISTINGS_SQL),
    (feeds.provider_health, feeds.PROVIDER_HEALTH_SQL),
    (quotes.fallback_symbols, quotes.FALLBACK_SYMBOLS_SQL),
    (quotes.needs_fundamentals, quotes.NEEDS_FUNDAMENTALS_SQL),
    (quotes.quote_change_percent, quotes.QUOTE_CHANGE_PERCENT_SQL),
    (quotes.relative_volume, quotes.RELATIVE_VOLUME_SQL),
    (quotes.merge_providers, quotes.MERGE_PROVIDERS_SQL),
    (quotes.priced_rows, quotes.PRICED_ROWS_SQL),
    (quotes.enrich_symbols, quotes.ENRICH_SYMBOLS_SQL),
    (quotes.provenance, quotes.PROVENANCE_SQL),
    (quotes.quote_rows, quotes.QUOTE_ROWS_SQL),
    (quotes.refresh_summary, quotes.REFRESH_SUMMARY_SQL),
    (quotes.vendor_coverage, quotes.VENDOR_COVERAGE_SQL),
    (calendar.exchange_time, calendar.EXCHANGE_TIME_SQL),
    (calendar.previous_trading_day, calendar.PREVIOUS_TRADING_DAY_SQL),
    (calendar.market_closed, calendar.MARKET_CLOSED_SQL),
    (calendar.market_session, calendar.MARKET_SESSION_SQL),
    (tickers.eligible_listings, tickers.ELIGIBLE_LISTINGS_SQL),
    (tickers.listing_rows, tickers.LISTING_ROWS_SQL),
    (tickers.ticker_summary, tickers.TICKER_SUMMARY_SQL),
    (tickers.upsert_tickers, tickers.UPSERT_TICKERS_SQL),
    (tickers.sync_tickers, tickers.SYNC_TICKERS_SQL),
    (snapshots.upsert_screened, snapshots.UPSERT_SCREENED_SQL),
    (snapshots.upsert_quotes, snapshots.UPSERT_QUOTES_SQL),
    (snapshots.upsert_bars, snapshots.UPSERT_BARS_SQL),
    (snapshots.snapshot_as_of, snapshots.SNAPSHOT_AS_OF_SQL),
    (snapshots.constraint_violations, snapshots.CONSTRAINT_VIOLATIONS_SQL),
    (snapshots.bulk_load, snapshots.BULK_LOAD_SQL),
    (watch.prune_watchlists, watch.PRUNE_WATCHLISTS_SQL),
    (watch.watched_snapshot, watch.WATCHED_SNAPSHOT_SQL),
    (watch.stale_watchlists, watch.STALE_WATCHLISTS_SQL),
    (ticks.session_vwap, ticks.SESSION_VWAP_SQL),
    (ticks.tick_volume_check, ticks.TICK_VOLUME_CHECK_SQL),
    (feeds.run_latency, feeds.RUN_LATENCY_SQL),
    (quotes.refresh_pages, quotes.REFRESH_PAGES_SQL),
    (quotes.quote_accuracy, quotes.QUOTE_ACCURACY_SQL),
    (screening.explain_screen, screening.EXPLAIN_SCREEN_SQL),
    (tickers.universe_changes, tickers.UNIVERSE_CHANGES_SQL),
    (tickers.unlisted_symbols, tickers.UNLISTED_SYMBOLS_SQL),
    (history.snapshot_history, history.SNAPSHOT_HISTORY_SQL),
    (history.screen_entries, history.SCREEN_ENTRIES_SQL),
    (history.freshness_history, history.FRESHNESS_HISTORY_SQL),
]

JSON_COLUMNS = ("record", "raw")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, data_root):
    base = f"{data_root}/{request.param}"
    return base, duck(base)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, scale, job, sql):
    base, con = scale
    json_cols = [c for c in JSON_COLUMNS if c in con.sql(sql).columns]
    assert_matches_sql(job(spark, base), con, sql, json_cols=json_cols or None)
