"""Snapshot maintenance jobs: logged writes, constraint checks and bulk loads."""

from __future__ import annotations

from stockweave.operators import snapshot as K
from stockweave.plans.common import DEFAULT_AS_OF, tables, write_new


def upsert_screened(spark, base, seq_from=None, seq_to=None):
    """The snapshot after the logged screen writes, written to a new folder."""
    t = tables(spark, base)
    return write_new(K.upsert_screened(t.stocks, t.stock_updates, seq_from, seq_to), spark, "snapshots/screened")


def upsert_quotes(spark, base, seq_from=None, seq_to=None):
    """The snapshot after the logged refresh writes, written to a new folder."""
    t = tables(spark, base)
    return write_new(K.upsert_quotes(t.stocks, t.stock_updates, seq_from, seq_to), spark, "snapshots/quotes")


def upsert_bars(spark, base, seq_from=None, seq_to=None):
    """The snapshot after the logged daily writes, written to a new folder."""
    t = tables(spark, base)
    return write_new(K.upsert_bars(t.stocks, t.stock_updates, seq_from, seq_to), spark, "snapshots/bars")


def snapshot_as_of(spark, base, upto_seq=None):
    """The snapshot the write log leaves up to ``upto_seq``, built from empty."""
    return K.snapshot_as_of(tables(spark, base).stock_updates, upto_seq)


def constraint_violations(spark, base, quarantine: dict | None = None):
    """Rows of stocks, stock_tickers and watchlists that break a constraint, with reasons.

    Violating rows (with reasons) go to a quarantine folder and valid rows to another, per
    table; ``quarantine``, when given, receives the folders' DataFrames."""
    t = tables(spark, base)
    checked = K.constraint_checks(t.stocks, t.stock_tickers, t.watchlists)
    from pyspark.sql import functions as F

    parts = []
    for name, df in checked.items():
        bad = write_new(df.where(F.size("reasons") > 0), spark, f"quarantine/{name}")
        good = write_new(df.where(F.size("reasons") == 0).drop("table_name", "row_key", "reasons"), spark,
                         f"validated/{name}")
        if quarantine is not None:
            quarantine[name] = (bad, good)
        parts.append(bad.select("table_name", "row_key", "reasons"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def bulk_load(spark, base, as_of=DEFAULT_AS_OF, rejected: dict | None = None):
    """The snapshot plus new rows for unambiguous vendor symbols it lacks; symbols whose
    vendor entries disagree are not loaded but written as a report, which ``rejected``, when
    given, receives."""
    t = tables(spark, base)
    new_rows, bad = K.bulk_load_rows(t.vendor_universe, t.stocks, as_of)
    report = write_new(bad, spark, "reports/bulk_load")
    if rejected is not None:
        rejected["bulk_load"] = report
    from stockweave.sources.tables import STOCKS_COLUMNS

    return write_new(t.stocks.select(*STOCKS_COLUMNS).unionByName(new_rows), spark, "snapshots/bulk_load")


# Reference SQL (DuckDB dialect) for the snapshot jobs at their default parameters, used by the
# tests as an independent statement of each result over the same tables.
_ALL_STOCK_COLUMNS = ["symbol", "name", "price", "open", "high", "low", "close", "volume", "change_percent", "raw",
                      "updated_at", "float_shares", "market_cap", "premarket_change", "postmarket_change",
                      "day_volume", "shares_float", "relative_volume"]
_SCREEN_SENDS = ["name", "price", "volume", "change_percent", "raw", "updated_at", "market_cap", "shares_float",
                 "relative_volume"]
_FULL_SENDS = _SCREEN_SENDS + ["open", "high", "low", "close"]


def _upsert_sql(writer: str, sends: list[str]) -> str:
    cols = ", ".join(
        f"CASE WHEN u.symbol IS NOT NULL THEN u.{c} ELSE s.{c} END AS {c}" if c in sends else f"s.{c} AS {c}"
        for c in _ALL_STOCK_COLUMNS[1:])
    return f"""
SELECT coalesce(u.symbol, s.symbol) AS symbol, {cols}
FROM stocks s FULL OUTER JOIN (
  SELECT * FROM stock_updates WHERE writer = '{writer}'
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY seq DESC) = 1) u ON s.symbol = u.symbol"""


UPSERT_SCREENED_SQL = _upsert_sql("screen", _SCREEN_SENDS)
UPSERT_QUOTES_SQL = _upsert_sql("refresh", _FULL_SENDS)
UPSERT_BARS_SQL = _upsert_sql("daily", _FULL_SENDS)


def _last_sent(column: str) -> str:
    writers = "('screen', 'refresh', 'daily')" if column in _SCREEN_SENDS else "('refresh', 'daily')"
    return f"(max(struct_pack(s := seq, v := {column})) FILTER (WHERE writer IN {writers})).v AS {column}"


SNAPSHOT_AS_OF_SQL = f"""
SELECT symbol, {', '.join(_last_sent(c) for c in ['name', 'price', 'open', 'high', 'low', 'close', 'volume',
                                                    'change_percent', 'raw', 'updated_at', 'market_cap',
                                                    'shares_float', 'relative_volume'])}
FROM stock_updates GROUP BY symbol"""


def _reasons(*checks: tuple[str, str]) -> str:
    parts = ", ".join(f"CASE WHEN {cond} THEN '{code}' END" for code, cond in checks)
    return f"list_sort(list_filter([{parts}], lambda x: x IS NOT NULL))"


CONSTRAINT_VIOLATIONS_SQL = f"""
SELECT * FROM (
  SELECT 'stocks' AS table_name, CAST(symbol AS VARCHAR) AS row_key,
    {_reasons(('null_key', 'symbol IS NULL'), ('duplicate_key', 'symbol IS NOT NULL AND n > 1'),
              ('relative_volume_range', 'isnan(relative_volume) OR abs(relative_volume) >= 1000'))} AS reasons
  FROM (SELECT *, count(*) OVER (PARTITION BY symbol) AS n FROM stocks)
  UNION ALL
  SELECT 'stock_tickers', CAST(symbol AS VARCHAR),
    {_reasons(('null_key', 'symbol IS NULL'), ('duplicate_key', 'symbol IS NOT NULL AND n > 1'),
              ('exchange_enum', "exchange IS NULL OR exchange NOT IN ('NASDAQ', 'NYSE')"))}
  FROM (SELECT *, count(*) OVER (PARTITION BY symbol) AS n FROM stock_tickers)
  UNION ALL
  SELECT 'watchlists', CAST(id AS VARCHAR),
    {_reasons(('null_key', 'id IS NULL'), ('duplicate_key', 'id IS NOT NULL AND n > 1'),
              ('null_symbol', 'symbol IS NULL'),
              ('duplicate_pair', 'user_id IS NOT NULL AND symbol IS NOT NULL AND pairs > 1'))}
  FROM (SELECT *, count(*) OVER (PARTITION BY id) AS n, count(*) OVER (PARTITION BY user_id, symbol) AS pairs
        FROM watchlists))
WHERE len(reasons) > 0"""

BULK_LOAD_SQL = """
WITH e AS (SELECT DISTINCT symbol, price, volume, market_cap FROM vendor_universe WHERE symbol IS NOT NULL),
single AS (SELECT symbol FROM e GROUP BY symbol HAVING count(*) = 1)
SELECT symbol, price, volume, market_cap, updated_at, name FROM stocks
UNION ALL
SELECT e.symbol, e.price, e.volume, e.market_cap, TIMESTAMPTZ '2024-03-28 19:30:00+00', CAST(NULL AS VARCHAR)
FROM e SEMI JOIN single USING (symbol) ANTI JOIN stocks s USING (symbol)"""
