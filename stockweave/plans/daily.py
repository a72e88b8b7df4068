"""Daily bar jobs: loading one trading day into the snapshot and backfilling history."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockweave.functions.calendar import is_closed_instant, ny_date, previous_weekday
from stockweave.operators import daily as D
from stockweave.operators.reconcile import DAILY_SENDS
from stockweave.operators.snapshot import upsert
from stockweave.plans.common import DEFAULT_AS_OF, tables, write_new
from stockweave.sources import responses as R
from stockweave.sources.tables import STOCKS_COLUMNS


def _bars(t):
    return R.daily_bars(t.provider_responses)


def valid_symbols(spark, base):
    """Distinct non-empty listed symbols."""
    return D.valid_symbols(tables(spark, base).stock_tickers)


def previous_closes(spark, base):
    """Stored truthy price per symbol."""
    return D.previous_closes(tables(spark, base).stocks)


def bars_in_universe(spark, base, trade_date=None):
    """Bars of ``trade_date`` (all dates when None) whose symbol is listed."""
    t = tables(spark, base)
    return D.bars_in_universe(_bars(t), D.valid_symbols(t.stock_tickers), trade_date).drop("record")


def _attached(t, trade_date):
    inu = D.bars_in_universe(_bars(t), D.valid_symbols(t.stock_tickers), trade_date)
    return D.attach_previous_close(inu, D.previous_closes(t.stocks))


def attach_previous_close(spark, base, trade_date=None):
    """Listed bars with the stored previous close of their symbol."""
    t = tables(spark, base)
    return _attached(t, trade_date).select("trade_date", "symbol", "close", "previous_close")


def bar_change_percent(spark, base, trade_date=None):
    """Percent change of each listed bar against the stored previous close, else the open."""
    t = tables(spark, base)
    return D.with_bar_change(_attached(t, trade_date)).select("trade_date", "symbol", "change_percent")


def bar_rows(spark, base, trade_date=None, as_of=DEFAULT_AS_OF):
    """Priced listed bars shaped as daily snapshot writes."""
    t = tables(spark, base)
    return D.bar_rows(D.with_bar_change(_attached(t, trade_date)), as_of)


def daily_summary(spark, base, trade_date=None, as_of=DEFAULT_AS_OF):
    """Counts of a daily load per trade date (one row per date when ``trade_date`` is None)."""
    t = tables(spark, base)
    valid = D.valid_symbols(t.stock_tickers)
    rows = D.bar_rows(D.with_bar_change(_attached(t, trade_date)), as_of)
    return D.daily_summary(_bars(t), valid, rows, trade_date)


def default_trade_date(spark, as_of):
    """The previous New York weekday of ``as_of`` (holidays not skipped)."""
    one = spark.range(1).select(previous_weekday(ny_date(F.lit(as_of).cast("timestamp"))).alias("d"))
    return one.first()["d"]


def load_daily_bars(spark, base, as_of=DEFAULT_AS_OF, force: bool = False, trade_date=None, summary: dict | None = None):
    """Apply one trading day's bars to the snapshot, gated on the calendar of ``as_of``.

    On a New York weekend or holiday (unless ``force``) the snapshot is returned unchanged.
    An empty universe fails the job. The new snapshot is written to a new folder and the day's
    counts as a report, which ``summary``, when given, receives under ``daily_summary``."""
    t = tables(spark, base)
    stocks = t.stocks
    if not force and is_closed_instant(spark, as_of, t.us_market_holidays):
        return stocks.select(*STOCKS_COLUMNS)
    valid = D.valid_symbols(t.stock_tickers)
    if valid.limit(1).count() == 0:
        raise RuntimeError("the ticker universe is empty; refusing to load bars")
    day = trade_date if trade_date is not None else default_trade_date(spark, as_of)
    bars = write_new(_bars(t).where(F.col("trade_date") == F.lit(day)), spark, "bars")  # the pages are parsed once
    changed = D.with_bar_change(D.attach_previous_close(D.bars_in_universe(bars, valid, day), D.previous_closes(stocks)))
    rows = D.bar_rows(changed, as_of)
    report = write_new(D.daily_summary(bars, valid, rows, day), spark, "reports/daily_summary")
    if summary is not None:
        summary["daily_summary"] = report
    new = upsert(stocks, rows.drop("trade_date"), DAILY_SENDS, STOCKS_COLUMNS)
    return write_new(new, spark, "snapshots/daily")


def daily_change_history(spark, base):
    """Change per bar when loading every bar date in turn from an empty snapshot."""
    t = tables(spark, base)
    hist = D.daily_change_history(_bars(t), D.valid_symbols(t.stock_tickers))
    return hist.select("trade_date", "symbol", "close", "previous_close", "change_percent")


def bar_relative_volume(spark, base, lookback: int = 10):
    """Relative volume of each kept bar against the symbol's previous ``lookback`` bars."""
    t = tables(spark, base)
    hist = D.daily_change_history(_bars(t), D.valid_symbols(t.stock_tickers))
    return D.bar_relative_volume(hist, lookback).select("trade_date", "symbol", "avg10", "relative_volume")


# Reference SQL (DuckDB dialect) for the daily jobs at their default parameters (every bar date),
# used by the tests as an independent statement of each result over the same tables.
VALID_SYMBOLS_SQL = "SELECT DISTINCT symbol FROM stock_tickers WHERE symbol IS NOT NULL AND symbol <> ''"

PREVIOUS_CLOSES_SQL = """
SELECT symbol, price AS previous_close FROM stocks WHERE price IS NOT NULL AND price <> 0 AND NOT isnan(price)"""


def _json_number(member: str, sql_type: str) -> str:
    path = f"'$.{member}'"
    return (f"CASE WHEN json_type(r, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
            f"THEN TRY_CAST(json_extract(r, {path}) AS {sql_type}) END")


DAILY_BAR_RECORDS_SQL = f"""
WITH pages AS (
  SELECT seq, trade_date, body FROM provider_responses
  WHERE provider = 'bars' AND trade_date IS NOT NULL AND http_status BETWEEN 200 AND 299 AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(body, '$.status') = 'VARCHAR'
    AND json_extract_string(body, '$.status') = 'OK' AND json_type(body, '$.results') = 'ARRAY'),
idx AS (SELECT seq, trade_date, body, unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS pos
        FROM pages),
recs AS (SELECT seq, trade_date, pos, json_extract(body, '$.results[' || pos || ']') AS r FROM idx),
bars AS (
  SELECT seq, pos, trade_date, json_extract_string(r, '$.T') AS symbol,
    {_json_number('o', 'DOUBLE')} AS open, {_json_number('h', 'DOUBLE')} AS high,
    {_json_number('l', 'DOUBLE')} AS low, {_json_number('c', 'DOUBLE')} AS close,
    {_json_number('v', 'DOUBLE')} AS volume, {_json_number('vw', 'DOUBLE')} AS vwap,
    {_json_number('t', 'BIGINT')} AS bar_time_ms, {_json_number('n', 'BIGINT')} AS num_trades, r AS record
  FROM recs WHERE json_type(r) = 'OBJECT' AND json_type(r, '$.T') = 'VARCHAR')
SELECT trade_date, symbol, open, high, low, close, volume, vwap, bar_time_ms, num_trades, record FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_date, symbol ORDER BY seq DESC, pos DESC) AS w
  FROM bars WHERE symbol IS NOT NULL AND symbol <> '') WHERE w = 1"""

DAILY_BARS_SQL = f"""
SELECT trade_date, symbol, open, high, low, close, volume, vwap, bar_time_ms, num_trades
FROM ({DAILY_BAR_RECORDS_SQL})"""

BARS_IN_UNIVERSE_SQL = f"""
SELECT trade_date, symbol, close FROM ({DAILY_BARS_SQL}) b WHERE symbol IN ({VALID_SYMBOLS_SQL})"""

_ATTACHED_SQL = f"""
SELECT b.*, p.previous_close FROM ({DAILY_BARS_SQL}) b LEFT JOIN ({PREVIOUS_CLOSES_SQL}) p USING (symbol)
WHERE b.symbol IN ({VALID_SYMBOLS_SQL})"""

ATTACH_PREVIOUS_CLOSE_SQL = f"SELECT trade_date, symbol, close, previous_close FROM ({_ATTACHED_SQL})"


def _change_sql(close: str, previous: str, open_: str) -> str:
    base = f"(CASE WHEN {previous} > 0 THEN {previous} WHEN {open_} > 0 THEN {open_} END)"
    x = f"(({close} - {base}) / {base} * 100)"
    return (f"CASE WHEN {close} IS NULL OR {close} = 0 OR isnan({close}) OR {base} IS NULL OR {x} = 0 THEN NULL "
            f"ELSE CAST(round(CAST({x} AS DECIMAL(38, 18)), 4) AS DOUBLE) END")


BAR_CHANGE_PERCENT_SQL = f"""
SELECT trade_date, symbol, {_change_sql('close', 'previous_close', 'open')} AS change_percent FROM ({_ATTACHED_SQL})"""

BAR_ROWS_SQL = f"""
SELECT trade_date, symbol, CAST(NULL AS VARCHAR) AS name, close AS price, open, high, low, close,
  CAST(trunc(volume) AS BIGINT) AS volume, {_change_sql('close', 'previous_close', 'open')} AS change_percent,
  TIMESTAMPTZ '2024-03-28 19:30:00+00' AS updated_at, CAST(NULL AS DOUBLE) AS market_cap
FROM ({_ATTACHED_SQL}) WHERE close IS NOT NULL AND close <> 0 AND NOT isnan(close)"""

_KEPT_BARS_SQL = f"""
SELECT * FROM ({DAILY_BARS_SQL}) WHERE symbol IN ({VALID_SYMBOLS_SQL})
  AND close IS NOT NULL AND close <> 0 AND NOT isnan(close)"""

DAILY_CHANGE_HISTORY_SQL = f"""
SELECT trade_date, symbol, close, previous_close, {_change_sql('close', 'previous_close', 'open')} AS change_percent
FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous_close FROM ({_KEPT_BARS_SQL}))"""

BAR_RELATIVE_VOLUME_SQL = f"""
SELECT trade_date, symbol, avg10,
  CASE WHEN volume IS NULL OR avg10 IS NULL OR avg10 = 0 OR n_before = 0 THEN NULL
       ELSE CAST(round(CAST(volume / avg10 AS DECIMAL(38, 18)), 2) AS DOUBLE) END AS relative_volume
FROM (SELECT *, avg(volume) OVER w AS avg10, count(*) OVER w AS n_before FROM ({_KEPT_BARS_SQL})
      WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))"""

DAILY_SUMMARY_SQL = f"""
WITH b AS (SELECT trade_date, symbol, close, symbol IN ({VALID_SYMBOLS_SQL}) AS listed FROM ({DAILY_BARS_SQL}))
SELECT trade_date, count(*) AS bars_received, (SELECT count(*) FROM ({VALID_SYMBOLS_SQL})) AS universe_size,
  count(*) FILTER (WHERE listed) AS processed,
  count(*) FILTER (WHERE listed AND close IS NOT NULL AND close <> 0 AND NOT isnan(close)) AS updated,
  count(*) FILTER (WHERE NOT listed OR close IS NULL OR close = 0 OR isnan(close)) AS skipped,
  CAST(0 AS BIGINT) AS errors
FROM b GROUP BY trade_date"""
