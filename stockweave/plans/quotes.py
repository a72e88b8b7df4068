"""Quote reconciliation and refresh jobs over landed quote-vendor runs."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockweave.functions.calendar import is_closed_instant, ny_date, with_closed_flag
from stockweave.functions.metrics import (quote_change_percent as change_expr, relative_volume_refresh,
                                          relative_volume_screen)
from stockweave.operators import reconcile as Q
from stockweave.operators.reports import delta_symbols as delta_symbol_list
from stockweave.operators.snapshot import latest_by_key, upsert
from stockweave.plans.common import DEFAULT_AS_OF, latest_run, run_responses, tables, write_new
from stockweave.plans.feeds import COMPANY_PROFILES_SQL, FALLBACK_QUOTES_SQL, LATEST_PER_SYMBOL_SQL, PRIMARY_QUOTES_SQL
from stockweave.plans.reports import numbered_universe
from stockweave.sources import responses as R
from stockweave.sources.tables import STOCKS_COLUMNS


def fallback_symbols(spark, base):
    """Per run, wanted symbols with no primary record."""
    pr = tables(spark, base).provider_responses
    wanted = Q.wanted_symbols(pr)
    return Q.fallback_symbols(wanted, R.primary_quotes(pr).join(wanted, Q.KEYS, "left_semi"))


def needs_fundamentals(spark, base):
    """Per run, symbols whose primary record lacks a truthy market cap or float."""
    pr = tables(spark, base).provider_responses
    return Q.needs_fundamentals(Q.wanted_symbols(pr), R.primary_quotes(pr))


def merge_providers(spark, base, writer: str = "refresh"):
    """Merged vendor quotes per run and symbol."""
    return Q.merge_providers(tables(spark, base).provider_responses, writer).drop("raw")


def vendor_coverage(spark, base, writer: str = "refresh"):
    """Per run: symbols wanted, how many merged rows each vendor fed, rows merged and priced, and
    wanted symbols no vendor returned, for watching vendor gaps and fallback use."""
    return Q.vendor_coverage(tables(spark, base).provider_responses, writer)


def priced_rows(spark, base, writer: str = "refresh"):
    """Merged quotes with a symbol and a truthy price."""
    return Q.priced_rows(Q.merge_providers(tables(spark, base).provider_responses, writer)).drop("raw")


def quote_change_percent(spark, base):
    """Per primary quote, the vendor change or the one derived from the previous close."""
    p = R.primary_quotes(tables(spark, base).provider_responses)
    return p.select("run_id", "symbol", change_expr(F.col("change_percent"), F.col("price"),
                                                    F.col("previous_close")).alias("change_percent"))


def relative_volume(spark, base):
    """Per primary quote, relative volume under the screen and the refresh rules."""
    p = R.primary_quotes(tables(spark, base).provider_responses)
    v, a, given = F.col("volume"), F.col("average_volume"), F.col("relative_volume")
    return p.select("run_id", "symbol",
                    F.coalesce(given, relative_volume_screen(v, a)).alias("screen_value"),
                    F.coalesce(given, relative_volume_refresh(v, a)).alias("refresh_value"))


def provenance(spark, base):
    """The ``raw`` provenance JSON of every merged quote (refresh rules) and every bar."""
    from stockweave.operators.daily import bar_provenance

    pr = tables(spark, base).provider_responses
    quotes = Q.merge_providers(pr, "refresh").select(
        F.lit("quote").alias("kind"), "run_id", F.lit(None).cast("date").alias("trade_date"), "symbol", "raw")
    bars = R.daily_bars(pr).select(
        F.lit("bar").alias("kind"), F.lit(None).cast("string").alias("run_id"), "trade_date", "symbol",
        bar_provenance().alias("raw"))
    return quotes.unionByName(bars)


def enrich_symbols(spark, base, writer: str = "refresh", run_id: str | None = None):
    """Priced, merged rows ready for the snapshot, per run and symbol."""
    rows = Q.enrich_symbols(tables(spark, base).provider_responses, writer, run_id)
    return rows.select("run_id", "symbol", "name", "price", "open", "high", "low", "volume", "change_percent",
                       "market_cap", "shares_float", "relative_volume")


def quote_rows(spark, base, writer: str = "refresh", as_of=DEFAULT_AS_OF):
    """Merged rows shaped as snapshot writes of ``writer``, stamped ``as_of``."""
    return Q.enrich_symbols(tables(spark, base).provider_responses, writer, None, as_of)


def refresh_summary(spark, base):
    """Per refresh run: requested, updated and failed symbol counts."""
    return Q.refresh_summary(tables(spark, base).provider_responses)


def refresh_runs(responses, holidays, force: bool):
    """Refresh runs with their order (first seq), stamp (last fetch) and open-day flag."""
    runs = responses.where(F.col("run_id").startswith("refresh")).groupBy("run_id").agg(
        F.min("seq").alias("run_order"), F.min("fetched_at").alias("run_time"), F.max("fetched_at").alias("stamp"))
    runs = with_closed_flag(runs.withColumn("_d", ny_date(F.col("run_time"))), "_d", holidays).drop("_d")
    return runs if force else runs.where(~F.col("closed"))


def run_rows(responses, runs):
    """Each run's refresh rows, stamped with the run's last fetch time, with the run's place in the order.

    Written once: vendor bodies are parsed here only, and whatever a refresh reports or stores comes from this copy."""
    rows = Q.enrich_symbols(responses.join(runs.select("run_id"), "run_id", "left_semi"), "refresh")
    stamped = rows.drop("updated_at", "writer", "sent").join(
        runs.select("run_id", "run_order", F.col("stamp").alias("updated_at")), "run_id")
    return write_new(stamped, responses.sparkSession, "enriched")


def latest_run_rows(rows):
    """The latest run's row per symbol. Applying runs one after another equals one upsert of these."""
    return latest_by_key(rows, "symbol", ["run_order"], [c for c in Q.REFRESH_SENDS if c != "symbol"] + ["run_id", "run_order"])


def refresh_full(spark, base, force: bool = False, summary: dict | None = None):
    """Apply every landed refresh run, in run order, to the snapshot; runs that started on a
    New York weekend or holiday are skipped unless ``force``. Each run's counts are written as a
    report; ``summary``, when given, receives it."""
    t = tables(spark, base)
    pr = t.provider_responses.where(F.col("run_id").startswith("refresh"))
    runs = refresh_runs(pr, t.us_market_holidays, force)
    rows = run_rows(pr, runs)
    asked = pr.where(F.col("provider") == "primary").join(runs.select("run_id"), "run_id", "left_semi")
    report = write_new(Q.run_counts(asked.select("run_id").distinct(), Q.wanted_symbols(asked), rows), spark, "reports/refresh_summary")
    if summary is not None:
        summary["refresh_summary"] = report
    new = upsert(t.stocks, latest_run_rows(rows), Q.REFRESH_SENDS, STOCKS_COLUMNS)
    return write_new(new, spark, "snapshots/refresh_full")


def refresh_delta(spark, base, run_id: str | None = None, as_of=DEFAULT_AS_OF, force: bool = False,
                  n: int = 100, summary: dict | None = None):
    """Refresh only the currently most active stored symbols from one landed run (default:
    the latest refresh run), on open days unless ``force``. Without a landed run nothing changes.

    The report counts the active symbols: how many were wanted, got a quote and failed."""
    t = tables(spark, base)
    stocks = t.stocks
    if not force and is_closed_instant(spark, as_of, t.us_market_holidays):
        return stocks.select(*STOCKS_COLUMNS)
    rid = run_id or latest_run(t.provider_responses, "refresh", "primary")
    wanted = delta_symbol_list(stocks, n).select(F.lit(rid).cast("string").alias("run_id"), "symbol")
    rows = Q.enrich_symbols(run_responses(t.provider_responses, rid), "refresh", None, as_of)
    rows = write_new(rows.drop("writer", "sent").join(wanted, Q.KEYS, "left_semi"), spark, "enriched")
    runs = spark.createDataFrame([(rid,)] if rid else [], "run_id string")
    report = write_new(Q.run_counts(runs, wanted, rows), spark, "reports/refresh_summary")
    if summary is not None:
        summary["refresh_summary"] = report
    new = upsert(stocks, rows, Q.REFRESH_SENDS, STOCKS_COLUMNS)
    return write_new(new, spark, "snapshots/refresh_delta")


def refresh_pages(spark, base, page_size: int = 500, page: int | None = None, force: bool = False, summary: dict | None = None):
    """Refresh the listed universe page by page, or one page of it, from the runs that :func:`refresh_full` applies.

    Returns each symbol of the pages with the run, price and time of its quote, NULL if no run priced it. The new snapshot
    is written to a new folder, and the counts per page as a report; ``summary``, when given, receives both."""
    t = tables(spark, base)
    pages = numbered_universe(spark, base).where(F.col("symbol") != "").select(F.floor(F.col("pos") / page_size).alias("page"), "symbol")
    if page is not None:
        pages = pages.where(F.col("page") == page)
    pr = t.provider_responses.where(F.col("run_id").startswith("refresh"))
    rows = latest_run_rows(run_rows(pr, refresh_runs(pr, t.us_market_holidays, force)))
    rows = write_new(rows.join(pages, "symbol", "left_semi"), spark, "enriched")
    snapshot = write_new(upsert(t.stocks, rows, Q.REFRESH_SENDS, STOCKS_COLUMNS), spark, "snapshots/refresh_pages")
    quoted = pages.join(rows.select("symbol", "run_id", "price", F.col("updated_at").alias("quoted_at")), "symbol", "left").select(
        "page", "symbol", "run_id", "price", "quoted_at")
    counts = quoted.groupBy("page").agg(F.count(F.lit(1)).alias("requested"), F.count("run_id").alias("updated"))
    report = write_new(counts.withColumn("failed", F.col("requested") - F.col("updated")), spark, "reports/refresh_pages")
    if summary is not None:
        summary |= {"snapshot": snapshot, "refresh_pages": report}
    return quoted


def quote_accuracy(spark, base, summary: dict | None = None):
    """How far each vendor's prices lie from the last trade at that moment.

    The median distance per vendor is written as a report; ``summary``, when given, receives it."""
    t = tables(spark, base)
    pr = t.provider_responses
    sides = (("primary", R.primary_quotes), ("fallback", R.fallback_quotes), ("profile", R.company_profiles))
    vendors = [side(pr).select("run_id", F.lit(name).alias("provider"), "symbol", "price", "seq") for name, side in sides]
    rows = vendors[0].union(vendors[1]).union(vendors[2]).join(pr.select("seq", F.col("fetched_at").alias("quoted_at")), "seq")
    rows = write_new(Q.quote_accuracy(rows, t.quote_ticks), spark, "quote_accuracy")
    report = write_new(rows.groupBy("provider").agg(
        F.count(F.lit(1)).alias("quotes"), F.count("trade_seq").alias("with_trade"),
        F.percentile_approx(F.abs("off_percent"), 0.5, 100_000).alias("median_off_percent")), spark, "reports/quote_accuracy")
    if summary is not None:
        summary["quote_accuracy"] = report
    return rows


# Reference SQL (DuckDB dialect) for the reconciliation jobs at their default parameters (every
# run, refresh rules), used by the tests as an independent statement of each result.
def _reference_sql():
    from stockweave.plans.daily import DAILY_BAR_RECORDS_SQL
    from stockweave.plans.feeds import COMPANY_PROFILE_RECORDS_SQL, FALLBACK_QUOTE_RECORDS_SQL

    def json_object_sql(**members):
        """A JSON object text with the members whose value is not NULL (values are JSON text)."""
        parts = ", ".join(f"'\"{k}\":' || CAST({v} AS VARCHAR)" for k, v in members.items())
        return f"'{{' || array_to_string(list_filter([{parts}], lambda x: x IS NOT NULL), ',') || '}}'"

    def round_exact(x, places):
        return f"CAST(round(TRY_CAST({x} AS DECIMAL(38, 18)), {places}) AS DOUBLE)"

    wanted = """
SELECT DISTINCT run_id, s AS symbol
FROM (SELECT run_id, unnest(requested_symbols) AS s FROM provider_responses WHERE provider = 'primary')
WHERE s IS NOT NULL AND s <> ''"""
    primary = f"SELECT p.* FROM ({PRIMARY_QUOTES_SQL}) p SEMI JOIN ({wanted}) w USING (run_id, symbol)"
    fallback_symbols = f"SELECT run_id, symbol FROM ({wanted}) w ANTI JOIN ({primary}) p USING (run_id, symbol)"
    needs = f"""
SELECT run_id, symbol FROM ({primary})
WHERE market_cap IS NULL OR market_cap = 0 OR isnan(market_cap)
   OR shares_float IS NULL OR shares_float = 0 OR isnan(shares_float)"""
    screen_change = (f"coalesce(change_percent, CASE WHEN price <> 0 AND previous_close <> 0 "
                     f"THEN {round_exact('(price - previous_close) / previous_close * 100', 4)} END)")
    screen_rv = (f"coalesce(relative_volume, CASE WHEN volume IS NOT NULL AND average_volume <> 0 "
                 f"THEN {round_exact('volume / average_volume', 2)} END)")
    refresh_rv = (f"coalesce(relative_volume, CASE WHEN volume <> 0 AND NOT isnan(volume) AND average_volume <> 0 "
                  f"AND NOT isnan(average_volume) THEN {round_exact('volume / average_volume', 2)} END)")
    merged = f"""
WITH w AS ({wanted}), P AS ({primary}),
Fb AS (SELECT f.* FROM ({FALLBACK_QUOTE_RECORDS_SQL}) f SEMI JOIN ({fallback_symbols}) x USING (run_id, symbol)),
R AS (SELECT r.* FROM ({COMPANY_PROFILE_RECORDS_SQL}) r SEMI JOIN ({needs}) x USING (run_id, symbol))
SELECT w.run_id, w.symbol, coalesce(P.name, Fb.name, R.name) AS name, coalesce(P.price, Fb.price, R.price) AS price,
  coalesce(P.open, Fb.open) AS open, coalesce(P.high, Fb.high) AS high, coalesce(P.low, Fb.low) AS low,
  coalesce(P.change_percent, Fb.change_percent) AS change_percent, coalesce(P.volume, Fb.volume) AS volume,
  coalesce(P.market_cap, R.market_cap) AS market_cap, coalesce(P.shares_float, R.shares_float) AS shares_float,
  P.refresh_rv AS relative_volume,
  list_filter([CASE WHEN P.symbol IS NOT NULL THEN 'primary' END, CASE WHEN Fb.symbol IS NOT NULL THEN 'fallback' END,
               CASE WHEN R.symbol IS NOT NULL THEN 'profile' END], lambda x: x IS NOT NULL) AS sources,
  {json_object_sql(primary="P.record", twelve="Fb.record", fmp="R.record")} AS raw
FROM w LEFT JOIN (SELECT *, {refresh_rv} AS refresh_rv FROM P) P USING (run_id, symbol)
LEFT JOIN Fb USING (run_id, symbol) LEFT JOIN R USING (run_id, symbol)
WHERE P.symbol IS NOT NULL OR Fb.symbol IS NOT NULL OR R.symbol IS NOT NULL"""
    priced = f"SELECT * FROM ({merged}) WHERE symbol <> '' AND price IS NOT NULL AND price <> 0 AND NOT isnan(price)"
    shaped = f"""
SELECT run_id, symbol, name, price, open, high, low, CAST(trunc(volume) AS BIGINT) AS volume, change_percent,
  market_cap, CAST(trunc(shares_float) AS BIGINT) AS shares_float, relative_volume, raw FROM ({priced})"""
    bars = f"""
SELECT 'bar' AS kind, CAST(NULL AS VARCHAR) AS run_id, trade_date, symbol,
  {json_object_sql(polygon_bar="record", vwap="vwap", timestamp="bar_time_ms", num_trades="num_trades")} AS raw
FROM ({DAILY_BAR_RECORDS_SQL})"""
    return {
        "FALLBACK_SYMBOLS_SQL": fallback_symbols,
        "NEEDS_FUNDAMENTALS_SQL": needs,
        "QUOTE_CHANGE_PERCENT_SQL": f"SELECT run_id, symbol, {screen_change} AS change_percent FROM ({PRIMARY_QUOTES_SQL})",
        "RELATIVE_VOLUME_SQL": f"""
SELECT run_id, symbol, {screen_rv} AS screen_value, {refresh_rv} AS refresh_value FROM ({PRIMARY_QUOTES_SQL})""",
        "MERGE_PROVIDERS_SQL": f"SELECT * EXCLUDE (raw) FROM ({merged})",
        "PRICED_ROWS_SQL": f"SELECT * EXCLUDE (raw) FROM ({priced})",
        "ENRICH_SYMBOLS_SQL": f"SELECT * EXCLUDE (raw) FROM ({shaped})",
        "PROVENANCE_SQL": f"""
SELECT 'quote' AS kind, run_id, CAST(NULL AS DATE) AS trade_date, symbol, raw FROM ({merged})
UNION ALL {bars}""",
        "QUOTE_ROWS_SQL": f"""
SELECT run_id, symbol, 'refresh' AS writer, name, price, open, high, low, CAST(NULL AS DOUBLE) AS close, volume,
  change_percent, raw, TIMESTAMPTZ '2024-03-28 19:30:00+00' AS updated_at, market_cap, shares_float, relative_volume,
  ['symbol', 'name', 'price', 'volume', 'change_percent', 'raw', 'updated_at', 'market_cap', 'shares_float',
   'relative_volume', 'open', 'high', 'low', 'close'] AS sent
FROM ({shaped})""",
        "REFRESH_SUMMARY_SQL": f"""
WITH w AS ({wanted}), u AS ({shaped})
SELECT r.run_id, (SELECT count(*) FROM w WHERE w.run_id = r.run_id) AS requested,
  (SELECT count(*) FROM u WHERE u.run_id = r.run_id) AS updated,
  (SELECT count(*) FROM w WHERE w.run_id = r.run_id) - (SELECT count(*) FROM u WHERE u.run_id = r.run_id) AS failed
FROM (SELECT DISTINCT run_id FROM provider_responses WHERE provider = 'primary' AND starts_with(run_id, 'refresh')) r""",
    }


globals().update(_reference_sql())

VENDOR_COVERAGE_SQL = f"""
WITH runs AS (SELECT DISTINCT run_id FROM provider_responses WHERE provider = 'primary'),
wanted AS (
  SELECT run_id, count(*) AS wanted FROM (
    SELECT DISTINCT run_id, s AS symbol
    FROM (SELECT run_id, unnest(requested_symbols) AS s FROM provider_responses WHERE provider = 'primary')
    WHERE s IS NOT NULL AND s <> '')
  GROUP BY run_id),
merged AS (
  SELECT run_id, count(*) AS merged,
    count(*) FILTER (WHERE list_contains(sources, 'primary')) AS primary_rows,
    count(*) FILTER (WHERE list_contains(sources, 'fallback')) AS fallback_rows,
    count(*) FILTER (WHERE list_contains(sources, 'profile')) AS profile_rows
  FROM ({MERGE_PROVIDERS_SQL}) GROUP BY run_id),
priced AS (SELECT run_id, count(*) AS priced FROM ({PRICED_ROWS_SQL}) GROUP BY run_id)
SELECT r.run_id, coalesce(w.wanted, 0) AS wanted, coalesce(m.primary_rows, 0) AS "primary",
  coalesce(m.fallback_rows, 0) AS fallback, coalesce(m.profile_rows, 0) AS profile,
  coalesce(m.merged, 0) AS merged, coalesce(p.priced, 0) AS priced,
  coalesce(w.wanted, 0) - coalesce(m.merged, 0) AS unmatched
FROM runs r LEFT JOIN wanted w USING (run_id) LEFT JOIN merged m USING (run_id) LEFT JOIN priced p USING (run_id)"""

QUOTE_ACCURACY_SQL = f"""
WITH quotes AS (
  SELECT q.run_id, q.provider, q.symbol, q.price, p.fetched_at AS quoted_at
  FROM (SELECT run_id, 'primary' AS provider, symbol, price FROM ({PRIMARY_QUOTES_SQL})
        UNION ALL SELECT run_id, 'fallback', symbol, price FROM ({FALLBACK_QUOTES_SQL})
        UNION ALL SELECT run_id, 'profile', symbol, price FROM ({COMPANY_PROFILES_SQL})) q
  JOIN ({LATEST_PER_SYMBOL_SQL}) l USING (run_id, provider, symbol) JOIN provider_responses p ON p.seq = l.seq WHERE price > 0 AND NOT isnan(price)),
trades AS (
  SELECT symbol, ts, max(seq) AS seq, arg_max(price, seq) AS price FROM quote_ticks WHERE price > 0 AND NOT isnan(price) GROUP BY symbol, ts)
SELECT q.*, t.seq AS trade_seq, t.ts AS trade_at, t.price AS trade_price, (epoch_us(quoted_at) - epoch_us(t.ts)) / 1e6 AS age_seconds,
  (q.price - t.price) / t.price * 100 AS off_percent
FROM quotes q ASOF LEFT JOIN trades t ON q.symbol = t.symbol AND q.quoted_at >= t.ts"""

REFRESH_PAGES_SQL = f"""
WITH runs AS (
  SELECT run_id, min(seq) AS run_order, max(fetched_at) AS stamp, CAST(timezone('America/New_York', min(fetched_at)) AS DATE) AS day
  FROM provider_responses WHERE run_id LIKE 'refresh%' GROUP BY run_id),
priced AS (
  SELECT symbol, run_id, price, stamp FROM ({ENRICH_SYMBOLS_SQL}) JOIN runs USING (run_id)
  WHERE isodow(day) < 6 AND day NOT IN (SELECT holiday_date FROM us_market_holidays)
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY run_order DESC) = 1)
SELECT (pos // 500) AS page, symbol, run_id, price, stamp AS quoted_at
FROM (SELECT symbol, row_number() OVER (ORDER BY symbol) - 1 AS pos FROM stock_tickers) LEFT JOIN priced USING (symbol) WHERE symbol <> ''"""
