"""Screen jobs: the stored-row screen, list screens and market screens with vendor top-up.

A screen request builds lazy DataFrames for its cached rows, enriched rows, results, stats
and snapshot writes. Only bounded counts that choose the path (at most ``limit`` rows, or the
one candidates response of the run) reach the driver; writing the enriched rows back is an
explicit step.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockweave.operators import screen as S
from stockweave.operators.ranking import global_rank, top_k
from stockweave.operators.reconcile import SCREEN_SENDS, enrich_symbols
from stockweave.operators.snapshot import upsert
from stockweave.plans.common import DEFAULT_AS_OF, latest_run, run_responses, tables, write_new
from stockweave.session import new_output_dir
from stockweave.sources import responses as R
from stockweave.sources.tables import STOCKS_COLUMNS

RESULT_COLUMNS = ["rank", "symbol", "origin", "price", "change_percent", "volume", "market_cap", "updated_at",
                  "source"]
NO_BOUNDS = S.Bounds()


@dataclass
class ScreenRequest:
    """The lazy parts of one screen request."""

    source: str
    cached: DataFrame
    enriched: DataFrame
    combined: DataFrame
    results: DataFrame
    stats: DataFrame
    snapshot: DataFrame | None = None


def _enriched_rows(responses: DataFrame, run_id: str | None, wanted: DataFrame, as_of) -> DataFrame:
    """The run's rows for the wanted symbols; none without a run.

    Written once, so that the snapshot, the results and the statistics of a request share one parse of the bodies."""
    rows = enrich_symbols(run_responses(responses, run_id), "screen", None, as_of)
    return write_new(rows.join(wanted.select("symbol"), "symbol", "left_semi"), responses.sparkSession, "enriched")


def _finish(t, source, cached, enriched, bounds, limit, positions, checked, write, spark):
    snapshot = None
    if write and enriched is not None:
        # Enriched rows are written back before the lenient screen, as the snapshot's writer.
        snapshot = write_new(upsert(t.stocks, enriched, SCREEN_SENDS, STOCKS_COLUMNS), spark, "snapshots/screen")
    enriched_rows = enriched.drop("run_id", "writer", "sent") if enriched is not None else None
    combined = (S.combine_results(cached, enriched_rows) if enriched_rows is not None
                else cached.withColumn("origin", F.lit("cached")))
    filtered = S.screen_lenient(combined, bounds)
    ranked = S.limit_results(filtered, limit, positions).withColumn("source", F.lit(source))
    stats = S.screen_stats(ranked, source, checked, enriched)
    empty = cached.limit(0)
    if write:
        stats.write.mode("errorifexists").parquet(new_output_dir(spark, "reports/screen"))
    return ScreenRequest(source, cached, enriched if enriched is not None else empty, combined, ranked, stats,
                         snapshot)


def default_symbol_list(responses: DataFrame, run_id: str | None) -> DataFrame:
    """The symbols a screen run asked the primary vendor about, in order (``pos``, ``symbol``)."""
    asked = run_responses(responses, run_id).where((F.col("provider") == "primary") & F.col("requested_symbols").isNotNull())
    # One row per request, without its body; only the lists' lengths are summed up in order.
    earlier = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    asked = asked.select("requested_symbols", F.coalesce(F.sum(F.size("requested_symbols")).over(earlier), F.lit(0)).alias("before"))
    return asked.select("before", F.posexplode("requested_symbols").alias("at", "symbol")).select(
        (F.col("before") + F.col("at")).cast("int").alias("pos"), "symbol")


def symbol_list(spark, responses: DataFrame, run_id: str | None, symbols: Sequence[str] | DataFrame | None) -> DataFrame:
    """A caller's symbols as (pos, symbol): a list, a DataFrame of that shape, or a run's own list."""
    if symbols is None:
        return default_symbol_list(responses, run_id or latest_run(responses, "screen", "primary"))
    if isinstance(symbols, DataFrame):
        return symbols
    return spark.createDataFrame(list(enumerate(symbols)), "pos int, symbol string")


def request_symbols(spark, base, run_id=None, symbols: Sequence[str] | DataFrame | None = None, bounds: S.Bounds = NO_BOUNDS,
                    limit: int = 250, realtime: bool = False, as_of=DEFAULT_AS_OF, write: bool = True,
                    max_symbols: int | None = None) -> ScreenRequest:
    """Screen a symbol list: stored rows of the list passing the strict screen (fresh ones in
    realtime mode), plus vendor-enriched misses (every listed symbol in realtime mode).

    ``max_symbols``, if given, limits the stored lookup to the head of the list; every other listed symbol is enriched."""
    t = tables(spark, base)
    pr = t.provider_responses
    rid = run_id or latest_run(pr, "screen", "primary")
    listed = symbol_list(spark, pr, rid, symbols)
    cached = S.cached_rows(t.stocks, listed, bounds, realtime, as_of, max_symbols)
    wanted = S.first_positions(listed) if realtime else S.cache_misses(t.stocks, listed, bounds, False, as_of, max_symbols)
    enriched = _enriched_rows(pr, rid, wanted, as_of)
    source = "realtime" if realtime else "hybrid"
    return _finish(t, source, cached, enriched, bounds, limit, listed, listed, write, spark)


def request_market(spark, base, run_id=None, bounds: S.Bounds = NO_BOUNDS, limit: int = 250,
                   realtime: bool = False, as_of=DEFAULT_AS_OF, write: bool = True) -> ScreenRequest:
    """Screen every stored quote; top up from the run's vendor candidates when fewer than
    ``limit`` stored rows match (or always, in realtime mode)."""
    t = tables(spark, base)
    pr = t.provider_responses
    cached = S.cached_rows(t.stocks, None, bounds, realtime, as_of)
    matched = S.screen_lenient(cached, bounds)
    if not realtime and matched.limit(limit).count() >= limit:
        return _finish(t, "cache", cached, None, bounds, limit, None, None, False, spark)
    rid = run_id or latest_run(pr, "screen", "candidates") or latest_run(pr, "screen")
    if rid is None:
        # No run to enrich from: the stored matches are all there is.
        return _finish(t, "cache", cached, None, bounds, limit, None, None, False, spark)
    latest = (pr.where((F.col("run_id") == rid) & (F.col("provider") == "candidates"))
              .orderBy(F.col("seq").desc()).select("http_status").first())
    if latest is None:
        candidates = S.discover_candidates(t.vendor_universe, limit, bounds)
    elif not (latest["http_status"] is not None and 200 <= latest["http_status"] <= 299):
        return _finish(t, "cache_fallback", cached, None, bounds, limit, None, None, False, spark)
    else:
        candidates = R.candidate_symbols(pr).where(F.col("run_id") == rid).select("pos", "symbol")
    if candidates.limit(1).count() == 0:
        # Keep the stored matches rather than discarding them.
        return _finish(t, "fmp_empty", cached, None, bounds, limit, None, None, False, spark)
    uncached = S.first_positions(candidates).join(cached.select("symbol"), "symbol", "left_anti")
    enriched = _enriched_rows(pr, rid, uncached, as_of)
    return _finish(t, "hybrid", cached, enriched, bounds, limit, None, candidates, write, spark)


def screen_symbols(spark, base, run_id=None, bounds: S.Bounds = NO_BOUNDS, limit: int = 250,
                   realtime: bool = False, as_of=DEFAULT_AS_OF, symbols: Sequence[str] | DataFrame | None = None):
    """Screen ``symbols``, or the latest screen run's list; enriched rows are written to a new
    snapshot and the request's statistics to a report beside it."""
    req = request_symbols(spark, base, run_id, symbols, bounds, limit, realtime, as_of)
    return req.results.select(*RESULT_COLUMNS)


def screen_market(spark, base, run_id=None, bounds: S.Bounds = NO_BOUNDS, limit: int = 250,
                  realtime: bool = False, as_of=DEFAULT_AS_OF):
    """Screen all stored quotes, topping up from vendor candidates when too few match."""
    req = request_market(spark, base, run_id, bounds, limit, realtime, as_of)
    return req.results.select(*RESULT_COLUMNS)


def screen_stats(spark, base, run_id=None, bounds: S.Bounds = NO_BOUNDS, limit: int = 250,
                 realtime: bool = False, as_of=DEFAULT_AS_OF):
    """Statistics of the list screen of the latest screen run."""
    return request_symbols(spark, base, run_id, None, bounds, limit, realtime, as_of, write=False).stats


def combine_results(spark, base, run_id=None, as_of=DEFAULT_AS_OF):
    """The latest list screen's stored rows and all rows its run enriched, one per symbol."""
    return _run_rows(spark, base, run_id, as_of)[0].select("symbol", "origin", "price", "change_percent", "volume", "updated_at",
                               "name", "market_cap", "shares_float", "relative_volume", "open", "high", "low",
                               "close")


def _run_rows(spark, base, run_id, as_of):
    t = tables(spark, base)
    pr = t.provider_responses
    rid = run_id or latest_run(pr, "screen", "primary")
    listed = default_symbol_list(pr, rid)
    enriched = enrich_symbols(run_responses(pr, rid), "screen", None, as_of).drop("run_id", "writer", "sent")
    return S.combine_results(S.cached_rows(t.stocks, listed, NO_BOUNDS, False, as_of), enriched), listed


def limit_results(spark, base, run_id=None, limit: int = 250, as_of=DEFAULT_AS_OF):
    """The ranked, limited rows of the latest list screen."""
    rows, listed = _run_rows(spark, base, run_id, as_of)
    return S.limit_results(rows, limit, listed).select("rank", "symbol", "origin")


def export_results(spark, base, run_id=None, as_of=DEFAULT_AS_OF):
    """The latest list screen's results as JSON records, also written as a JSON file set."""
    req = request_symbols(spark, base, run_id, as_of=as_of, write=False)
    out = S.export_results(req.results.drop("source"), req.source)
    path = new_output_dir(spark, "exports/screen")
    out.select("json").write.mode("errorifexists").text(path)
    return out


def screen_strict(spark, base, bounds: S.Bounds = NO_BOUNDS):
    """Stored quotes with a price that meet every given bound."""
    return S.screen_strict(tables(spark, base).stocks, bounds)


def screen_lenient(spark, base, bounds: S.Bounds = NO_BOUNDS):
    """Stored quotes passing every truthy bound, NULL or zero values passing."""
    return S.screen_lenient(tables(spark, base).stocks, bounds)


def fresh_quotes(spark, base, as_of=DEFAULT_AS_OF):
    """Stored quotes updated within five minutes of ``as_of``."""
    return S.fresh_quotes(tables(spark, base).stocks, as_of)


def discover_candidates(spark, base, limit: int = 250, bounds: S.Bounds = NO_BOUNDS):
    """Screen candidates from the vendor universe."""
    return S.discover_candidates(tables(spark, base).vendor_universe, limit, bounds)


def lookup_symbols(spark, base, run_id=None, cap: int | None = None, symbols: Sequence[str] | DataFrame | None = None):
    """Stored quotes of ``symbols``, or of the latest screen run's list."""
    t = tables(spark, base)
    pr = t.provider_responses
    return S.lookup_symbols(t.stocks, symbol_list(spark, pr, run_id, symbols), cap)


def cache_misses(spark, base, run_id=None, bounds: S.Bounds = NO_BOUNDS, realtime: bool = False,
                 as_of=DEFAULT_AS_OF, symbols: Sequence[str] | DataFrame | None = None):
    """Symbols of ``symbols``, or of the latest screen run's list, with no stored row passing the strict screen."""
    t = tables(spark, base)
    pr = t.provider_responses
    return S.cache_misses(t.stocks, symbol_list(spark, pr, run_id, symbols), bounds, realtime, as_of)


def explain_screen(spark, base, bounds: S.Bounds = S.Bounds(price_min=5, price_max=150, volume_min=10_000, change_min=2), summary: dict | None = None):
    """Which bounds keep each stored quote out of a screen, judged strictly.

    How many quotes each bound rejects, and rejects alone, is written as a report; ``summary``, when given, receives it."""
    rows = S.explain_screen(tables(spark, base).stocks, bounds)
    report = write_new(S.bound_effects(rows), spark, "reports/bound_effects")
    if summary is not None:
        summary["bound_effects"] = report
    return rows


def momentum_screen(spark, base, limit: int | None = None):
    """Stored quotes priced 5 to 150 with at least 10,000 shares traded and up at least 2 %.

    The strongest movers rank first; all matches are returned unless ``limit`` asks for a top list."""
    rows = tables(spark, base).stocks.where(
        "price between 5 and 150 and volume >= 10000 and change_percent >= 2 and not isnan(price) and not isnan(change_percent)")
    order = [F.desc("change_percent"), F.asc("symbol")]
    ranked = global_rank(rows, order) if limit is None else top_k(rows, order, limit)
    return ranked.withColumn("rank", F.col("rank").cast("int")).select("rank", "symbol", "price", "change_percent", "volume", "market_cap")


# Reference SQL (DuckDB dialect), used by the tests as an independent statement of the result.
EXPLAIN_SCREEN_SQL = """
WITH judged AS (
  SELECT symbol, price, volume, change_percent,
    list_filter([CASE WHEN change_percent < 2 AND NOT isnan(change_percent) THEN 'change_min' END, CASE WHEN price > 150 AND NOT isnan(price) THEN 'price_max' END,
      CASE WHEN price < 5 THEN 'price_min' END, CASE WHEN volume < 10000 THEN 'volume_min' END], lambda x: x IS NOT NULL) AS outside,
    list_filter([CASE WHEN change_percent IS NULL OR isnan(change_percent) THEN 'change_min' END, CASE WHEN price IS NULL OR isnan(price) THEN 'price_max' END,
      CASE WHEN price IS NULL OR isnan(price) THEN 'price_min' END, CASE WHEN volume IS NULL THEN 'volume_min' END], lambda x: x IS NOT NULL) AS missing
  FROM stocks)
SELECT symbol, len(outside) = 0 AND len(missing) = 0 AS matched,
  coalesce(price BETWEEN 5 AND 150 AND NOT isnan(price) AND volume >= 10000
    AND (change_percent IS NULL OR isnan(change_percent) OR change_percent = 0 OR change_percent >= 2), false) AS shown, outside, missing
FROM judged"""
