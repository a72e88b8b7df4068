"""Made-up tables for tests that state their rows by hand."""

import datetime as dt
import json
import tempfile

from stockweave.sources.tables import SCHEMAS

THURSDAY = dt.datetime(2024, 3, 28, 15)  # 11:00 in New York
SATURDAY = dt.datetime(2024, 3, 30, 15)
_COLUMNS = {name: [f.strip().split(" ")[0] for f in schema.split(", ")] for name, schema in SCHEMAS.items()}


def frame(spark, name, rows):
    """Rows given as dicts; columns left out are NULL."""
    return spark.createDataFrame([tuple(row.get(c) for c in _COLUMNS[name]) for row in rows], SCHEMAS[name])


def add(spark, folder, name, rows):
    """Land rows as one more file of a table."""
    frame(spark, name, rows).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def folder_with(spark, **tables):
    """A new folder with every table; those not given are empty."""
    folder = tempfile.mkdtemp(prefix="stockweave-landed-")
    for name in SCHEMAS:
        add(spark, folder, name, tables.get(name, []))
    return folder


def response(seq, run_id, records, at=THURSDAY, provider="primary", status=200, **more):
    """One landed vendor response. ``records`` is what its body says, or the body itself."""
    body = records if isinstance(records, str) or records is None else json.dumps(records)
    if provider == "primary" and "requested_symbols" not in more:
        more["requested_symbols"] = [r["symbol"] for r in records]
    return {"seq": seq, "run_id": run_id, "provider": provider, "fetched_at": at, "http_status": status, "body": body, **more}


def quote(symbol, price, volume=1000, change=1.0, **more):
    return {"symbol": symbol, "price": price, "volume": volume, "changePercent": change, "marketCap": 5e9, "sharesOutstanding": 1e6, **more}
