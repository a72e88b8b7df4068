"""Declared schemas of the stored tables and a reader that never infers one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STOCKS_COLUMNS = [
    "symbol", "name", "price", "open", "high", "low", "close", "volume", "change_percent",
    "raw", "updated_at", "float_shares", "market_cap", "premarket_change", "postmarket_change",
    "day_volume", "shares_float", "relative_volume",
]

_STOCK_FIELDS = (
    "symbol string, name string, price double, open double, high double, low double, "
    "close double, volume bigint, change_percent double, raw string, updated_at timestamp, "
    "float_shares bigint, market_cap double, premarket_change double, postmarket_change double, "
    "day_volume bigint, shares_float bigint, relative_volume double"
)

SCHEMAS = {
    "stocks": _STOCK_FIELDS,
    "stock_tickers": (
        "symbol string, company_name string, security_name string, market_category string, "
        "test_issue string, financial_status string, round_lot_size bigint, etf string, "
        "next_shares string, exchange string"
    ),
    "watchlists": "id string, user_id string, symbol string, created_at timestamp",
    "deleted_users": "user_id string, deleted_at timestamp",
    "us_market_holidays": "holiday_date date, holiday_name string",
    "vendor_universe": "symbol string, exchange string, price double, market_cap double, volume bigint",
    "provider_responses": (
        "seq bigint, run_id string, provider string, fetched_at timestamp, http_status int, "
        "requested_symbols array<string>, trade_date date, page int, body string"
    ),
    "quote_ticks": "seq bigint, ts timestamp, symbol string, price double, volume bigint",
    "stock_updates": "seq bigint, writer string, " + _STOCK_FIELDS,
}

STOCK_TICKERS_COLUMNS = [f.strip().split(" ")[0] for f in SCHEMAS["stock_tickers"].split(",")]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema.

    Column pruning and filters applied later reach the Parquet scan.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy access to the stored tables of one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
