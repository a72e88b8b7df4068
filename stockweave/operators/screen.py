"""Screening stored and freshly enriched quotes.

Two filters exist on purpose. The strict screen is what the stored-row lookup applies: every
given bound applies (zero included) and a NULL value fails it. The lenient screen is what is
applied to the combined result: absent, zero or NaN bounds are ignored and a NULL, zero or NaN
value passes. Both are plain ``where`` conjunctions, so they reach the Parquet scan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockweave.operators.ranking import top_k

FRESH_SECONDS = 300
VENUES = ("NASDAQ", "NYSE")


@dataclass(frozen=True)
class Bounds:
    """Inclusive screen bounds; ``None`` means not given."""

    price_min: float | None = None
    price_max: float | None = None
    volume_min: float | None = None
    market_cap_min: float | None = None
    market_cap_max: float | None = None
    float_max: float | None = None
    change_min: float | None = None
    change_max: float | None = None
    relative_volume_min: float | None = None

    def given(self) -> dict:
        return {f.name: getattr(self, f.name) for f in fields(self) if getattr(self, f.name) is not None}


# Which column each bound tests, and in which direction.
BOUND_COLUMNS = {
    "price_min": ("price", ">="),
    "price_max": ("price", "<="),
    "volume_min": ("volume", ">="),
    "market_cap_min": ("market_cap", ">="),
    "market_cap_max": ("market_cap", "<="),
    "float_max": ("shares_float", "<="),
    "change_min": ("change_percent", ">="),
    "change_max": ("change_percent", "<="),
    "relative_volume_min": ("relative_volume", ">="),
}
STRICT_BOUNDS = ("price_min", "price_max", "volume_min", "market_cap_min", "market_cap_max", "float_max")


def _meets(c: Column, op: str, bound: float) -> Column:
    return c >= F.lit(bound) if op == ">=" else c <= F.lit(bound)


def _not_nan(c: Column) -> Column:
    return ~F.isnan(c.cast("double"))


def strict_predicate(bounds: Bounds) -> Column:
    cond = F.col("price").isNotNull() & _not_nan(F.col("price"))
    for name, value in bounds.given().items():
        if name not in STRICT_BOUNDS or (isinstance(value, float) and math.isnan(value)):
            continue
        col, op = BOUND_COLUMNS[name]
        c = F.col(col)
        cond = cond & c.isNotNull() & _not_nan(c) & _meets(c, op, value)
    return cond


def screen_strict(stocks: DataFrame, bounds: Bounds) -> DataFrame:
    """Stored quotes with a price that meet every given bound; a NULL value fails."""
    return stocks.where(strict_predicate(bounds))


def bound_checks(bounds: Bounds) -> dict[str, tuple[Column, Column]]:
    """Per given bound, whether a row's value is missing (NULL or NaN) and whether it breaks the bound.

    All nine bounds apply as given: zero is a bound like any other, and a zero value a value."""
    checks = {}
    for name, value in bounds.given().items():
        col, op = BOUND_COLUMNS[name]
        missing = F.col(col).isNull() | F.isnan(F.col(col).cast("double"))
        checks[name] = (missing, ~missing & ~_meets(F.col(col), op, value))
    return checks


def explain_screen(stocks: DataFrame, bounds: Bounds) -> DataFrame:
    """Every quote with the bounds it breaks (``outside``), those it has no value for (``missing``), whether it meets
    all (``matched``), and whether an ordinary screen shows it (``shown``)."""
    checks = sorted(bound_checks(bounds).items())

    def names(side):
        return F.array_compact(F.array(*(F.when(check[side], name) for name, check in checks)).cast("array<string>"))

    rows = stocks.select("*", names(1).alias("outside"), names(0).alias("missing"))
    matched = (F.size("outside") == 0) & (F.size("missing") == 0)
    return rows.select("symbol", matched.alias("matched"), (strict_predicate(bounds) & lenient_predicate(bounds)).alias("shown"), "outside", "missing")


def bound_effects(explained: DataFrame) -> DataFrame:
    """Per bound, the rows it rejects and those that no other bound rejects."""
    broken = F.concat("outside", "missing")
    rows = explained.select(F.explode(broken).alias("bound"), (F.size(broken) == 1).alias("alone"))
    return rows.groupBy("bound").agg(F.count(F.lit(1)).alias("rejects"), F.count_if("alone").alias("rejects_alone"))


def _truthy_bound(value) -> bool:
    return value is not None and value != 0 and not (isinstance(value, float) and math.isnan(value))


def lenient_predicate(bounds: Bounds) -> Column:
    cond = F.lit(True)
    for name, value in bounds.given().items():
        if not _truthy_bound(value):
            continue
        col, op = BOUND_COLUMNS[name]
        c = F.col(col)
        cond = cond & (c.isNull() | F.isnan(c.cast("double")) | (c == 0) | _meets(c, op, value))
    return cond


def screen_lenient(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Rows passing every truthy bound, where NULL, zero or NaN values pass."""
    return df.where(lenient_predicate(bounds))


def fresh_quotes(stocks: DataFrame, as_of) -> DataFrame:
    """Rows stamped within five minutes of ``as_of`` (exactly five minutes stays)."""
    cutoff = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {FRESH_SECONDS} SECONDS")
    return stocks.where(F.col("updated_at").isNotNull() & (F.col("updated_at") >= cutoff))


def first_positions(symbols: DataFrame) -> DataFrame:
    """(symbol, pos) with each symbol's first position in an ordered list (``pos``, ``symbol``)."""
    return symbols.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.min("pos").cast("int").alias("pos"))


def lookup_symbols(stocks: DataFrame, symbols: DataFrame, cap: int | None = None) -> DataFrame:
    """Stored rows whose symbol is in the list (exact text); repeats do not repeat rows.

    ``symbols`` is a (pos, symbol) DataFrame, so a long request list stays distributed; a
    semi join never duplicates stored rows."""
    wanted = symbols if cap is None else symbols.where(F.col("pos") < cap)
    return stocks.join(wanted.select("symbol").where(F.col("symbol").isNotNull()), "symbol", "left_semi")


def cached_rows(stocks: DataFrame, symbols: DataFrame | None, bounds: Bounds, realtime: bool, as_of,
                cap: int | None = None) -> DataFrame:
    """Stored rows a screen starts from: the list's rows (if any) passing the strict screen,
    and only fresh ones in realtime mode."""
    rows = stocks if symbols is None else lookup_symbols(stocks, symbols, cap)
    rows = screen_strict(rows, bounds)
    return fresh_quotes(rows, as_of) if realtime else rows


def cache_misses(stocks: DataFrame, symbols: DataFrame, bounds: Bounds, realtime: bool = False, as_of=None,
                 cap: int | None = None) -> DataFrame:
    """Listed symbols with no cached row; a stored row that failed the bounds is a miss.

    ``cap`` limits the stored lookup alone: symbols past it are misses."""
    cached = cached_rows(stocks, symbols, bounds, realtime, as_of, cap)
    return first_positions(symbols).join(cached.select("symbol"), "symbol", "left_anti").select("pos", "symbol")


def discover_candidates(universe: DataFrame, limit: int = 250, bounds: Bounds = Bounds()) -> DataFrame:
    """The first ``2 * limit`` distinct symbols (binary order) of main-venue vendor entries
    within the truthy price, market cap and volume bounds."""
    cond = F.col("exchange").isin(*VENUES) & F.col("symbol").isNotNull()
    for name in ("price_min", "price_max", "market_cap_min", "market_cap_max", "volume_min"):
        value = getattr(bounds, name)
        if _truthy_bound(value):
            col, op = BOUND_COLUMNS[name]
            cond = cond & F.col(col).isNotNull() & _not_nan(F.col(col)) & _meets(F.col(col), op, value)
    distinct = universe.where(cond).select("symbol").distinct()
    ranked = top_k(distinct, [F.col("symbol").asc()], 2 * limit, "rank")
    return ranked.select((F.col("rank") - 1).cast("int").alias("pos"), "symbol")


def combine_results(cached: DataFrame, enriched: DataFrame) -> DataFrame:
    """Cached and enriched rows, one per symbol, the enriched row winning; ``origin`` tells which."""
    keep = cached.join(enriched.select("symbol"), "symbol", "left_anti").withColumn("origin", F.lit("cached"))
    fresh = enriched.withColumn("origin", F.lit("enriched"))
    return keep.unionByName(fresh, allowMissingColumns=True)


def limit_results(combined: DataFrame, limit: int = 250, positions: DataFrame | None = None) -> DataFrame:
    """Cached rows first, then enriched; by list position when a list was given, else by
    symbol; the first ``limit`` rows with rank from 1."""
    rows = combined
    order = [F.when(F.col("origin") == "cached", 0).otherwise(1)]
    if positions is not None:
        rows = rows.join(first_positions(positions).withColumnRenamed("pos", "_list_pos"), "symbol", "left")
        order.append(F.col("_list_pos").asc_nulls_last())
    order.append(F.col("symbol").asc())
    ranked = top_k(rows, order, limit, "rank")
    return ranked.drop("_list_pos") if positions is not None else ranked


def screen_stats(results: DataFrame, source: str, checked: DataFrame | None = None,
                 enriched: DataFrame | None = None) -> DataFrame:
    """One row: symbols checked (candidates or requested symbols when any, else results),
    rows with data and matched (both the returned rows), vendor rows used and the source."""
    tagged = results.select(F.lit("n").alias("k"))
    if checked is not None:
        tagged = tagged.unionByName(checked.select(F.lit("c").alias("k")))
    if enriched is not None:
        tagged = tagged.unionByName(enriched.select(F.lit("e").alias("k")))
    one = tagged.agg(*[F.count_if(F.col("k") == k).alias(k) for k in ("n", "c", "e")])
    return one.select(
        F.when(F.col("c") > 0, F.col("c")).otherwise(F.col("n")).cast("bigint").alias("symbols_checked"),
        F.col("n").cast("bigint").alias("symbols_with_data"),
        F.col("n").cast("bigint").alias("symbols_matched"),
        F.col("e").cast("bigint").alias("api_calls_used"),
        F.lit(source).alias("source"),
    )


def export_results(ranked: DataFrame, source) -> DataFrame:
    """One JSON text per result row with every column (NULLs written as null) plus source.

    Instants are written in ISO 8601 with all six fractional digits and the offset, so the
    stored microseconds survive the export."""
    src = source if isinstance(source, Column) else F.lit(source)
    cols = [c for c in ranked.columns if c != "source"]
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"}
    body = F.to_json(F.struct(*[F.col(c) for c in cols], src.alias("source")), options)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "symbol", body.alias("json"))
