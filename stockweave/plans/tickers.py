"""Ticker universe jobs: listings to ticker rows and the universe refresh."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockweave.operators import tickers as T
from stockweave.operators.daily import valid_symbols
from stockweave.operators.snapshot import upsert_tickers as upsert_ticker_rows
from stockweave.plans.common import latest_run, run_responses, tables, write_new
from stockweave.sources import responses as R


def eligible_listings(spark, base):
    """Listings of active common stocks on the two main exchanges."""
    return T.eligible_listings(R.ticker_listings(tables(spark, base).provider_responses))


def listing_rows(spark, base):
    """Eligible listings shaped as ticker rows."""
    return T.listing_rows(T.eligible_listings(R.ticker_listings(tables(spark, base).provider_responses)))


def _run_rows(t, run_id, max_pages):
    listings = R.ticker_listings(t.provider_responses, max_pages)
    if run_id is not None:
        listings = listings.where(F.col("run_id") == run_id)
    return listings, T.listing_rows(T.eligible_listings(listings))


def ticker_summary(spark, base, run_id: str | None = None, max_pages: int | None = None):
    """Pages, fetched, eligible and written counts per ticker-sync run (all runs when None)."""
    t = tables(spark, base)
    listings, rows = _run_rows(t, run_id, max_pages)
    runs = t.provider_responses.where(F.col("provider") == "listings").select("run_id").distinct()
    if run_id is not None:
        runs = runs.where(F.col("run_id") == run_id)
    summary = T.ticker_summary(listings, rows)
    out = runs.join(summary, "run_id", "left")
    return out.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                  for c in ("pages", "fetched", "eligible", "written")])


def upsert_tickers(spark, base, run_id: str | None = None):
    """The universe with one run's listing rows upserted (default: the latest listing run)."""
    t = tables(spark, base)
    rid = run_id or latest_run(t.provider_responses, "tickers", "listings")
    _, rows = _run_rows(t, rid, None)
    return write_new(upsert_ticker_rows(t.stock_tickers, rows), spark, "tickers/upsert")


def sync_tickers(spark, base, run_id: str | None = None, max_pages: int | None = None, summary: dict | None = None):
    """Refresh the universe from one listing download, on any day; never removes tickers."""
    t = tables(spark, base)
    rid = run_id or latest_run(t.provider_responses, "tickers", "listings")
    listings, rows = _run_rows(t, rid, max_pages)
    report = write_new(T.ticker_summary(listings, rows), spark, "reports/ticker_summary")
    if summary is not None:
        summary["ticker_summary"] = report
    return write_new(upsert_ticker_rows(t.stock_tickers, rows), spark, "tickers/sync")


def complete_run(responses) -> str | None:
    """The latest listing run whose last page that counts says that no page follows; None if there is none."""
    pages = R.listing_pages(responses).groupBy("run_id").agg(F.max_by("seq", "page").alias("seq"))
    body = F.try_parse_json("body")
    ended = F.coalesce(F.try_variant_get(body, "$.next_url", "string"), F.lit("")) == ""
    listings = responses.where(F.col("provider") == "listings")
    started = listings.groupBy("run_id").agg(F.min("seq").alias("started"))
    last = listings.join(pages, ["run_id", "seq"], "left_semi").where(ended).join(started, "run_id")
    row = last.orderBy(F.desc("started")).select("run_id").first()
    return None if row is None else row[0]


def universe_changes(spark, base):
    """Tickers that the latest complete listing download would add, correct or retire.

    A download that broke off is never used: it would make tickers look delisted."""
    t = tables(spark, base)
    run = complete_run(t.provider_responses)
    listings = R.ticker_listings(run_responses(t.provider_responses, run))
    changes = T.universe_changes(t.stock_tickers.where(F.lit(run is not None)), listings, T.listing_rows(T.eligible_listings(listings)))
    return changes.select(F.lit(run).cast("string").alias("run_id"), "*")


def unlisted_symbols(spark, base):
    """Every symbol in use that is not listed, how much data hangs on it, and the listed ticker it misspells."""
    t = tables(spark, base)
    ticks = t.quote_ticks.select("symbol", "seq").distinct()  # a redelivered tick counts once
    return T.unlisted_symbols(valid_symbols(t.stock_tickers), {
        "stored": t.stocks, "watched": t.watchlists, "ticks": ticks, "vendor_entries": t.vendor_universe})


# Reference SQL (DuckDB dialect) for the ticker jobs at their default parameters, used by the
# tests as an independent statement of each result over the same tables.
def _reference_sql():
    from stockweave.plans.feeds import TICKER_LISTINGS_SQL

    eligible = f"""
SELECT * FROM ({TICKER_LISTINGS_SQL})
WHERE primary_exchange IN ('XNYS', 'XNAS') AND market = 'stocks' AND active
  AND (type IS NULL OR type NOT IN ('ETF', 'ETN', 'UNIT', 'WARRANT'))"""
    rows = f"""
SELECT run_id, page, pos, ticker AS symbol, name AS security_name,
  CASE WHEN primary_exchange = 'XNYS' THEN 'NYSE' ELSE 'NASDAQ' END AS exchange, 'N' AS etf
FROM ({eligible})"""
    latest_run = """
SELECT run_id FROM provider_responses WHERE provider = 'listings'
GROUP BY run_id ORDER BY min(seq) DESC LIMIT 1"""
    run_rows = f"""
SELECT * FROM ({rows}) WHERE run_id = ({latest_run})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY page DESC, pos DESC) = 1"""
    upserted = f"""
SELECT coalesce(r.symbol, t.symbol) AS symbol, t.company_name,
  CASE WHEN r.symbol IS NOT NULL THEN r.security_name ELSE t.security_name END AS security_name,
  CASE WHEN r.symbol IS NOT NULL THEN r.exchange ELSE t.exchange END AS exchange,
  CASE WHEN r.symbol IS NOT NULL THEN r.etf ELSE t.etf END AS etf, t.round_lot_size
FROM stock_tickers t FULL OUTER JOIN ({run_rows}) r ON t.symbol = r.symbol"""
    listings = f"SELECT * FROM ({TICKER_LISTINGS_SQL})"
    return {
        "ELIGIBLE_LISTINGS_SQL": f"SELECT run_id, page, pos, ticker FROM ({eligible})",
        "LISTING_ROWS_SQL": rows,
        "TICKER_SUMMARY_SQL": f"""
SELECT r.run_id, coalesce(l.pages, 0) AS pages, coalesce(l.fetched, 0) AS fetched,
  coalesce(e.eligible, 0) AS eligible, coalesce(e.written, 0) AS written
FROM (SELECT DISTINCT run_id FROM provider_responses WHERE provider = 'listings') r
LEFT JOIN (SELECT run_id, count(DISTINCT page) AS pages, count(*) AS fetched FROM ({listings}) GROUP BY run_id) l
  USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS eligible, count(DISTINCT symbol) AS written FROM ({rows}) GROUP BY run_id) e
  USING (run_id)""",
        "UPSERT_TICKERS_SQL": upserted,
        "UNIVERSE_CHANGES_SQL": f"""
WITH listings AS ({listings}), eligible AS ({rows}),
ended AS (
  SELECT p.run_id FROM provider_responses p JOIN (SELECT run_id, max(page) AS page FROM listings GROUP BY run_id) l USING (run_id, page)
  WHERE p.provider = 'listings' AND p.http_status BETWEEN 200 AND 299 AND coalesce(json_extract_string(p.body, '$.next_url'), '') = ''
  QUALIFY row_number() OVER (PARTITION BY p.run_id ORDER BY p.seq DESC) = 1),
run AS (SELECT run_id FROM provider_responses WHERE run_id IN (FROM ended) AND provider = 'listings' GROUP BY run_id ORDER BY min(seq) DESC LIMIT 1),
new AS (
  SELECT * FROM eligible WHERE run_id = (FROM run) AND symbol IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY page DESC, pos DESC) = 1),
compared AS (
  SELECT coalesce(n.symbol, t.symbol) AS symbol,
    CASE WHEN t.symbol IS NULL THEN 'added'
         WHEN n.symbol IS NOT NULL THEN CASE WHEN (n.security_name, n.exchange) IS DISTINCT FROM (t.security_name, t.exchange) THEN 'changed' END
         WHEN t.symbol IN (SELECT ticker FROM listings WHERE run_id = (FROM run) AND ticker IS NOT NULL) THEN 'ineligible' ELSE 'delisted' END AS change,
    t.security_name AS old_name, n.security_name AS new_name, t.exchange AS old_exchange, n.exchange AS new_exchange
  FROM stock_tickers t FULL OUTER JOIN new n ON t.symbol = n.symbol)
SELECT run_id, c.* FROM compared c, run WHERE change IS NOT NULL""",
        "SYNC_TICKERS_SQL": f"SELECT symbol, security_name, exchange, etf, company_name FROM ({upserted})",
    }


globals().update(_reference_sql())

UNLISTED_SYMBOLS_SQL = """
WITH listed AS (SELECT DISTINCT symbol, translate(trim(symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain
                FROM stock_tickers WHERE symbol <> ''),
used AS (
  SELECT symbol, 1 AS stored, 0 AS watched, 0 AS ticks, 0 AS vendor_entries FROM stocks UNION ALL SELECT symbol, 0, 1, 0, 0 FROM watchlists
  UNION ALL SELECT symbol, 0, 0, 1, 0 FROM (SELECT DISTINCT seq, symbol FROM quote_ticks) UNION ALL SELECT symbol, 0, 0, 0, 1 FROM vendor_universe)
SELECT u.symbol, CAST(sum(stored) AS BIGINT) AS stored, CAST(sum(watched) AS BIGINT) AS watched, CAST(sum(ticks) AS BIGINT) AS ticks,
  CAST(sum(vendor_entries) AS BIGINT) AS vendor_entries,
  coalesce((SELECT list(l.symbol ORDER BY l.symbol) FROM listed l
            WHERE l.plain = translate(trim(u.symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')), []) AS listed_as
FROM used u WHERE u.symbol IS NOT NULL AND u.symbol NOT IN (SELECT symbol FROM listed) GROUP BY u.symbol"""
