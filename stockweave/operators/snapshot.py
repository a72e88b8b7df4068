"""Keeping the one-row-per-symbol snapshot: upserts, replaying a write log, constraint
checks and bulk loads.

Each writer sends a fixed set of columns. An upsert overwrites exactly the sent columns, NULL
included, keeps the others as stored, and inserts new symbols with the unsent columns NULL. It
is a full outer join on ``symbol`` with a per-column choice, never ``coalesce`` (a sent NULL
must win). Updates are first reduced to the latest per symbol with ``max_by``, which combines
map-side, so a symbol written millions of times costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockweave.operators.reconcile import WRITER_SENDS
from stockweave.sources.tables import STOCKS_COLUMNS, STOCK_TICKERS_COLUMNS

STOCK_TYPES = {
    "symbol": "string", "name": "string", "price": "double", "open": "double", "high": "double",
    "low": "double", "close": "double", "volume": "bigint", "change_percent": "double", "raw": "string",
    "updated_at": "timestamp", "float_shares": "bigint", "market_cap": "double",
    "premarket_change": "double", "postmarket_change": "double", "day_volume": "bigint",
    "shares_float": "bigint", "relative_volume": "double",
}


def latest_by_key(updates: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """The row with the greatest ``order`` per key (``max_by``, partially aggregated)."""
    packed = F.struct(*[F.col(c) for c in columns])
    ordering = F.struct(*[F.col(c) for c in order])
    out = updates.where(F.col(key).isNotNull()).groupBy(key).agg(F.max_by(packed, ordering).alias("_u"))
    return out.select(key, *[F.col(f"_u.{c}").alias(c) for c in columns])


def upsert(stored: DataFrame, updates: DataFrame, sent: list[str], columns: list[str],
           key: str = "symbol") -> DataFrame:
    """Apply one update per key: sent columns take the update's value (NULL included), other
    columns keep the stored value, or NULL for a new key. Keys without update are unchanged."""
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in columns]).withColumn("_s", F.lit(True))
    u = updates.select(*[F.col(c).alias(f"u_{c}") for c in sent]).withColumn("_u", F.lit(True))
    joined = s.join(u, F.col(f"s_{key}") == F.col(f"u_{key}"), "full_outer")
    has_update = F.col("_u").isNotNull()
    out = []
    for c in columns:
        if c == key:
            out.append(F.coalesce(F.col(f"u_{key}"), F.col(f"s_{key}")).alias(key))
        elif c in sent:
            out.append(F.when(has_update, F.col(f"u_{c}")).otherwise(F.col(f"s_{c}")).alias(c))
        else:
            out.append(F.col(f"s_{c}").alias(c))
    return joined.select(*out)


def writer_updates(stock_updates: DataFrame, writer: str, seq_from: int | None = None,
                   seq_to: int | None = None) -> DataFrame:
    """The logged writes of one writer in a seq range, latest per symbol."""
    rows = stock_updates.where(F.col("writer") == writer)
    if seq_from is not None:
        rows = rows.where(F.col("seq") >= seq_from)
    if seq_to is not None:
        rows = rows.where(F.col("seq") <= seq_to)
    return latest_by_key(rows, "symbol", ["seq"], [c for c in STOCKS_COLUMNS if c != "symbol"])


def apply_writes(stocks: DataFrame, updates: DataFrame, writer: str) -> DataFrame:
    """Upsert one writer's updates (one row per symbol) into the snapshot."""
    return upsert(stocks, updates, WRITER_SENDS[writer], STOCKS_COLUMNS)


def upsert_screened(stocks: DataFrame, stock_updates: DataFrame, seq_from=None, seq_to=None) -> DataFrame:
    return apply_writes(stocks, writer_updates(stock_updates, "screen", seq_from, seq_to), "screen")


def upsert_quotes(stocks: DataFrame, stock_updates: DataFrame, seq_from=None, seq_to=None) -> DataFrame:
    return apply_writes(stocks, writer_updates(stock_updates, "refresh", seq_from, seq_to), "refresh")


def upsert_bars(stocks: DataFrame, stock_updates: DataFrame, seq_from=None, seq_to=None) -> DataFrame:
    return apply_writes(stocks, writer_updates(stock_updates, "daily", seq_from, seq_to), "daily")


def _sends(writer: Column, column: str) -> Column:
    writers = [w for w, cols in WRITER_SENDS.items() if column in cols]
    return writer.isin(*writers)


def snapshot_as_of(stock_updates: DataFrame, upto_seq: int | None = None) -> DataFrame:
    """The snapshot a sequence of logged writes leaves, built from empty.

    Per symbol and column, the value of the highest-seq write whose writer sends that column
    (NULL included). One partially-aggregated ``groupBy`` replaces replaying the log."""
    rows = stock_updates if upto_seq is None else stock_updates.where(F.col("seq") <= upto_seq)
    cols = [c for c in STOCKS_COLUMNS if c != "symbol"]
    aggs = []
    for c in cols:
        if any(c in s for s in WRITER_SENDS.values()):
            order = F.when(_sends(F.col("writer"), c), F.col("seq"))
            aggs.append(F.max_by(F.col(c), order).alias(c))
        else:
            aggs.append(F.lit(None).cast(STOCK_TYPES[c]).alias(c))
    return rows.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(*aggs).select("symbol", *cols)


def _repeated(df: DataFrame, keys: list[str], cond: Column | None = None) -> DataFrame:
    """Key values that occur more than once (aggregated, so a hot key costs one row)."""
    src = df if cond is None else df.where(cond)
    return src.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")


def _flag_repeated(df: DataFrame, keys: list[str], flag: str, cond: Column | None = None) -> DataFrame:
    dup = _repeated(df, keys, cond).withColumn(flag, F.lit(True))
    return df.join(dup, keys, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _violations(df: DataFrame, table: str, key_col: str, checks: list[tuple[str, Column]]) -> DataFrame:
    reasons = F.array_sort(F.array_distinct(F.array_compact(F.array(*[F.when(c, F.lit(r)) for r, c in checks]))))
    tagged = df.withColumn("reasons", reasons)
    return tagged.select(F.lit(table).alias("table_name"), F.col(key_col).cast("string").alias("row_key"),
                         "reasons", *[F.col(c) for c in df.columns])


def constraint_checks(stocks: DataFrame, tickers: DataFrame, watchlists: DataFrame) -> dict:
    """Per table, its rows with a ``reasons`` array (empty for valid rows)."""
    s = _flag_repeated(stocks, ["symbol"], "_dup", F.col("symbol").isNotNull())
    rv = F.col("relative_volume")
    s_out = _violations(s, "stocks", "symbol", [
        ("null_key", F.col("symbol").isNull()),
        ("duplicate_key", F.col("_dup")),
        ("relative_volume_range", rv.isNotNull() & (F.isnan(rv) | (F.abs(rv) >= 1000))),
    ]).drop("_dup")
    t = _flag_repeated(tickers, ["symbol"], "_dup", F.col("symbol").isNotNull())
    t_out = _violations(t, "stock_tickers", "symbol", [
        ("null_key", F.col("symbol").isNull()),
        ("duplicate_key", F.col("_dup")),
        ("exchange_enum", F.col("exchange").isNull() | ~F.col("exchange").isin("NASDAQ", "NYSE")),
    ]).drop("_dup")
    w = _flag_repeated(watchlists, ["id"], "_dup", F.col("id").isNotNull())
    w = _flag_repeated(w, ["user_id", "symbol"], "_pair",
                       F.col("user_id").isNotNull() & F.col("symbol").isNotNull())
    w_out = _violations(w, "watchlists", "id", [
        ("null_key", F.col("id").isNull()),
        ("duplicate_key", F.col("_dup")),
        ("null_symbol", F.col("symbol").isNull()),
        ("duplicate_pair", F.col("_pair")),
    ]).drop("_dup", "_pair")
    return {"stocks": s_out, "stock_tickers": t_out, "watchlists": w_out}


def bulk_load_rows(universe: DataFrame, stocks: DataFrame, as_of):
    """New snapshot rows for vendor symbols not yet stored, and the symbols rejected because
    their entries disagree. Returns (new_rows, rejected)."""
    entries = universe.where(F.col("symbol").isNotNull()).select("symbol", "price", "volume", "market_cap").distinct()
    per_symbol = entries.groupBy("symbol").agg(F.count(F.lit(1)).alias("_versions"),
                                               F.first(F.struct("price", "volume", "market_cap")).alias("_e"))
    rejected = per_symbol.where(F.col("_versions") > 1).select("symbol", F.col("_versions").alias("versions"))
    single = per_symbol.where(F.col("_versions") == 1).join(stocks.select("symbol"), "symbol", "left_anti")
    values = {"price": F.col("_e.price"), "volume": F.col("_e.volume"), "market_cap": F.col("_e.market_cap"),
              "updated_at": F.lit(as_of).cast("timestamp")}
    new_rows = single.select(*[
        (F.col("symbol") if c == "symbol" else values.get(c, F.lit(None))).cast(STOCK_TYPES[c]).alias(c)
        for c in STOCKS_COLUMNS])
    return new_rows, rejected


TICKER_SENDS = ["symbol", "security_name", "exchange", "etf"]


def upsert_tickers(tickers: DataFrame, listing_rows: DataFrame) -> DataFrame:
    """Listing rows upserted into the ticker universe; per symbol the latest page and position
    counts; unlisted tickers are kept (delisted symbols are never removed)."""
    latest = latest_by_key(listing_rows.where(F.col("symbol").isNotNull()), "symbol", ["page", "pos"],
                           ["security_name", "exchange", "etf"])
    return upsert(tickers, latest, TICKER_SENDS, STOCK_TICKERS_COLUMNS)
