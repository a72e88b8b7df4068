"""Helpers that compare a Spark result with rows computed another way."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb

# The stored tables every comparison can read, registered as DuckDB views of the same files.
TABLES = ("stocks", "stock_tickers", "watchlists", "deleted_users", "us_market_holidays", "vendor_universe",
          "provider_responses", "quote_ticks", "stock_updates")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def _sort_key(row, idx):
    out = []
    for i in idx:
        v = row[i]
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.9g}"))
        else:
            out.append((1, repr(v)))
    return tuple(out)


def _same(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_same(a[k], b[k], tol) for k in a)
    return a == b


def _parse_json_columns(rows, columns, json_cols):
    idx = [columns.index(c) for c in json_cols or ()]
    if not idx:
        return rows
    return [tuple(json.loads(v) if i in idx and v is not None else v for i, v in enumerate(r)) for r in rows]


def assert_same_rows(spark_df, expected_rows, columns, key=None, tol=1e-9, json_cols=None):
    """Rows of ``spark_df`` (in ``columns`` order) equal ``expected_rows`` as a multiset.
    Columns in ``json_cols`` hold JSON text and compare parsed."""
    got = [tuple(_norm(r[c]) for c in columns) for r in spark_df.select(*columns).collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected_rows]
    got = _parse_json_columns(got, columns, json_cols)
    exp = _parse_json_columns(exp, columns, json_cols)
    idx = [columns.index(k) for k in key] if key else list(range(len(columns)))
    got.sort(key=lambda r: _sort_key(r, idx))
    exp.sort(key=lambda r: _sort_key(r, idx))
    assert len(got) == len(exp), f"row count {len(got)} != expected {len(exp)}"
    for g, e in zip(got, exp):
        assert all(_same(x, y, tol) for x, y in zip(g, e)), f"row differs:\n got      {g}\n expected {e}"


def assert_matches_sql(spark_df, con, sql, key=None, tol=1e-9, json_cols=None):
    """``spark_df`` equals what DuckDB computes for ``sql`` over the same tables."""
    rel = con.sql(sql)
    columns = list(rel.columns)
    missing = [c for c in columns if c not in spark_df.columns]
    assert not missing, f"columns {missing} missing from {spark_df.columns}"
    assert_same_rows(spark_df, rel.fetchall(), columns, key, tol, json_cols)
