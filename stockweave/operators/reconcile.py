"""Reconciling quotes from three vendors into one row per run and symbol.

A run asks the primary vendor for its wanted symbols. Symbols the primary did not return at all
go to the fallback vendor; symbols whose primary record lacks a market cap or float go to the
profile vendor. The gates matter: the fallback never fills gaps in a primary record, and rows
found only by the fallback get no fundamentals. Every step is a join on (run_id, symbol), so
the three vendor sides are hash-partitioned once on the same key and merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockweave.functions.metrics import (quote_change_percent, relative_volume_refresh,
                                          relative_volume_screen)
from stockweave.functions.json import NUMBER_TYPES as J_NUMBER_TYPES
from stockweave.functions.numbers import LEADING_NUMBER, trunc_to_long, truthy
from stockweave.operators.sequence import nearest
from stockweave.sources import responses as R

KEYS = ["run_id", "symbol"]
WRITERS = ("screen", "refresh")
# Trades of one symbol that a task puts in order at a time: an hour's.
TRADE_CHUNK_MICROS = 3600 * 1_000_000

# The snapshot columns each writer sends; other columns are left as stored.
SCREEN_SENDS = ["symbol", "name", "price", "volume", "change_percent", "raw", "updated_at",
                "market_cap", "shares_float", "relative_volume"]
REFRESH_SENDS = SCREEN_SENDS + ["open", "high", "low", "close"]
DAILY_SENDS = ["symbol", "name", "price", "open", "high", "low", "close", "volume", "change_percent",
               "raw", "updated_at", "market_cap", "shares_float", "relative_volume"]
WRITER_SENDS = {"screen": SCREEN_SENDS, "refresh": REFRESH_SENDS, "daily": DAILY_SENDS}


def wanted_symbols(responses: DataFrame) -> DataFrame:
    """Distinct symbols each run asked the primary vendor for (any status); NULL/empty dropped."""
    asked = responses.where(F.col("provider") == "primary").select(
        "run_id", F.explode("requested_symbols").alias("symbol"))
    return asked.where(F.col("symbol").isNotNull() & (F.col("symbol") != "")).distinct()


def fallback_symbols(wanted: DataFrame, primary: DataFrame) -> DataFrame:
    """Wanted symbols with no primary record in their run (a record with NULL fields counts)."""
    return wanted.join(primary.select(*KEYS), KEYS, "left_anti")


def needs_fundamentals(wanted: DataFrame, primary: DataFrame) -> DataFrame:
    """Wanted symbols whose primary record lacks a truthy market cap or float."""
    p = primary.join(wanted, KEYS, "left_semi")
    return p.where(~truthy(F.col("market_cap")) | ~truthy(F.col("shares_float"))).select(*KEYS)


def vendor_winners(responses: DataFrame) -> DataFrame:
    """Per (run_id, symbol): whether the run wanted the symbol, and the winning primary (``p``),
    fallback (``f``) and profile (``r``) records as typed structs (NULL when the vendor gave none).

    All three vendors' records and the wanted symbols go through one aggregation keyed by
    (run_id, symbol): a single shuffle, with ``max_by`` combining map-side, so a symbol repeated
    across many retried responses costs one row per task before the exchange. Typed fields
    are read only from the winning records, after the exchange.
    """
    recs = R.response_records(responses, ("primary", "fallback", "profile"))
    keyed = recs.select("run_id", R.record_symbol(F.col("rec")).alias("symbol"), "provider",
                        F.struct("seq", "pos").alias("_order"), "rec").where(F.col("symbol").isNotNull())
    asked = responses.where(F.col("provider") == "primary").select(
        "run_id", F.explode("requested_symbols").alias("symbol"))
    asked = asked.where(F.col("symbol").isNotNull() & (F.col("symbol") != "")).select(
        "run_id", "symbol", F.lit("wanted").alias("provider"))
    rows = keyed.unionByName(asked, allowMissingColumns=True)

    def winner(vendor: str):
        return F.max_by(F.col("rec"), F.when(F.col("provider") == vendor, F.col("_order")))

    won = rows.groupBy(*KEYS).agg(
        F.max(F.col("provider") == "wanted").alias("wanted"),
        winner("primary").alias("p_rec"), winner("fallback").alias("f_rec"), winner("profile").alias("r_rec"))
    return _typed_winners(won)


# Members each vendor's fields read: (field, record column, aliases in order, how to read).
_NUMBER, _TEXT, _LENIENT = "number", "text", "lenient"
_WINNER_FIELDS = (
    [("p", "name", R.PRIMARY_NAME_ALIASES, _TEXT)]
    + [("p", out, aliases, _NUMBER) for out, aliases in R.PRIMARY_FIELDS.items()]
    + [("f", "name", ("name",), _TEXT)]
    + [("f", out, (src,), _LENIENT) for out, src in R.FALLBACK_FIELDS.items()]
    + [("r", "name", ("companyName",), _TEXT), ("r", "price", ("price",), _NUMBER),
       ("r", "market_cap", ("mktCap", "marketCap"), _NUMBER), ("r", "shares_float", ("sharesOutstanding",), _NUMBER)]
)


def _typed_winners(won: DataFrame) -> DataFrame:
    """Typed fields of the winning records, read in steps.

    Each step is its own projection and refers to the previous step's columns, so a member is
    looked up once and a parsed value is not re-derived for every test made on it; this keeps
    the generated code of the stage small, however many fields the vendors have."""
    base = [*KEYS, "wanted", "p_rec", "f_rec", "r_rec"]
    members = {(v, a) for v, _, aliases, _ in _WINNER_FIELDS for a in aliases}
    name = {m: f"_m_{m[0]}_{m[1]}" for m in members}
    kinds = {(v, a): how for v, _, aliases, how in _WINNER_FIELDS for a in aliases}
    # Step 1: each member once, as a variant, with its JSON type.
    step1 = won.select(*base, *[F.try_variant_get(F.col(f"{v}_rec"), f"$['{a}']", "variant").alias(name[(v, a)])
                                for v, a in members])
    step1 = step1.select(*base, *[c for m in members for c in (
        F.col(name[m]), F.schema_of_variant(F.col(name[m])).alias(name[m] + "_t"))])

    # Step 2: numbers (JSON numbers only), texts (JSON strings only), lenient readings of text.
    def read(m):
        v, t = F.col(name[m]), F.col(name[m] + "_t")
        how = kinds[m]
        if how == _NUMBER:
            return F.when(t.isin(*J_NUMBER_TYPES) | t.startswith("DECIMAL"), F.try_variant_get(v, "$", "double"))
        if how == _TEXT:
            return F.when(t == "STRING", F.try_variant_get(v, "$", "string"))
        text = F.when(t == "STRING", F.try_variant_get(v, "$", "string")).otherwise(F.to_json(v))
        return F.regexp_extract(text, LEADING_NUMBER, 1).try_cast("double")

    step2 = step1.select(*base, *[read(m).alias(name[m]) for m in members])

    # Step 3: lenient readings drop NaN, infinities and zero; aliases resolve, first non-NULL wins.
    def final(m):
        c = F.col(name[m])
        if kinds[m] != _LENIENT:
            return c
        return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))) & (c != 0), c)

    step3 = step2.select(*base, *[final(m).alias(name[m]) for m in members])
    structs = {}
    for v, out, aliases, _ in _WINNER_FIELDS:
        structs.setdefault(v, []).append(F.coalesce(*[F.col(name[(v, a)]) for a in aliases]).alias(out))
    return step3.select(
        *base,
        F.col("p_rec").isNotNull().alias("has_p"), F.struct(*structs["p"]).alias("p"),
        F.col("f_rec").isNotNull().alias("has_f"), F.struct(*structs["f"]).alias("f"),
        F.col("r_rec").isNotNull().alias("has_r"), F.struct(*structs["r"]).alias("r"))


def merge_providers(responses: DataFrame, writer: str = "refresh") -> DataFrame:
    """One row per wanted symbol some gated vendor returned; per field the first non-NULL value
    in vendor order (zero is a value). ``sources`` lists the vendors present.

    The gates are row-local once each key's winners sit in one row: the fallback record counts
    only without a primary record, the profile record only when the primary record lacks a
    truthy market cap or float."""
    if writer not in WRITERS:
        raise ValueError(f"writer must be one of {WRITERS}")
    col = F.col
    w = vendor_winners(responses).where(col("wanted"))
    has_p = col("has_p")
    lacks = ~truthy(col("p.market_cap")) | ~truthy(col("p.shares_float"))
    # The fallback record counts only without a primary record; the profile record only when
    # the primary record lacks fundamentals.
    use_f = ~has_p & col("has_f")
    use_r = has_p & lacks & col("has_r")
    # Some vendor must count: has_p | use_f | use_r, which is has_p | has_f since the profile
    # counts only beside a primary record. Stated on the record flags, the filter needs no field.
    gated = w.where(has_p | col("has_f")).select(
        *KEYS, "p", F.when(use_f, col("f")).alias("f"), F.when(use_r, col("r")).alias("r"),
        has_p.alias("_p"), use_f.alias("_f"), use_r.alias("_r"),
        "p_rec", F.when(use_f, col("f_rec")).alias("f_rec"), F.when(use_r, col("r_rec")).alias("r_rec"))
    if writer == "screen":
        p_change = quote_change_percent(col("p.change_percent"), col("p.price"), col("p.previous_close"))
        p_rel = F.coalesce(col("p.relative_volume"), relative_volume_screen(col("p.volume"), col("p.average_volume")))
        ohl = {c: F.lit(None).cast("double") for c in ("open", "high", "low")}
    else:
        p_change = col("p.change_percent")
        p_rel = F.coalesce(col("p.relative_volume"), relative_volume_refresh(col("p.volume"), col("p.average_volume")))
        ohl = {c: F.coalesce(col(f"p.{c}"), col(f"f.{c}")) for c in ("open", "high", "low")}
    sources = F.array_compact(F.array(
        F.when(col("_p"), F.lit("primary")), F.when(col("_f"), F.lit("fallback")), F.when(col("_r"), F.lit("profile"))))
    return gated.select(
        *KEYS,
        F.coalesce(col("p.name"), col("f.name"), col("r.name")).alias("name"),
        F.coalesce(col("p.price"), col("f.price"), col("r.price")).alias("price"),
        ohl["open"].alias("open"), ohl["high"].alias("high"), ohl["low"].alias("low"),
        F.coalesce(p_change, col("f.change_percent")).alias("change_percent"),
        F.coalesce(col("p.volume"), col("f.volume")).alias("volume"),
        F.coalesce(col("p.market_cap"), col("r.market_cap")).alias("market_cap"),
        F.coalesce(col("p.shares_float"), col("r.shares_float")).alias("shares_float"),
        p_rel.alias("relative_volume"),
        sources.alias("sources"),
        F.to_json(F.struct(col("p_rec").alias("primary"), col("f_rec").alias("twelve"),
                           col("r_rec").alias("fmp"))).alias("raw"),
    )


def priced_rows(merged: DataFrame) -> DataFrame:
    """Merged rows with a non-empty symbol and a truthy price (negative prices pass)."""
    return merged.where(F.col("symbol").isNotNull() & (F.col("symbol") != "") & truthy(F.col("price")))


def quote_rows(priced: DataFrame, writer: str, as_of) -> DataFrame:
    """Priced rows shaped as snapshot writes: the writer's column set, stamped ``as_of``.

    Columns a writer does not send are NULL here and listed out of ``sent``."""
    sends = WRITER_SENDS[writer]
    stamp = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    values = {
        "name": F.col("name"), "price": F.col("price"),
        "open": F.col("open"), "high": F.col("high"), "low": F.col("low"),
        "close": F.lit(None).cast("double"),
        "volume": trunc_to_long(F.col("volume")),
        "change_percent": F.col("change_percent"), "raw": F.col("raw"),
        "updated_at": stamp,
        "market_cap": F.col("market_cap"), "shares_float": trunc_to_long(F.col("shares_float")),
        "relative_volume": F.col("relative_volume"),
    }
    types = {"name": "string", "raw": "string", "updated_at": "timestamp", "volume": "bigint", "shares_float": "bigint"}
    cols = [
        (values[c] if c in sends else F.lit(None)).cast(types.get(c, "double")).alias(c)
        for c in values
    ]
    return priced.select("run_id", "symbol", F.lit(writer).alias("writer"), *cols,
                         F.array(*[F.lit(c) for c in sends]).alias("sent"))


def enrich_symbols(responses: DataFrame, writer: str = "refresh", run_id: str | None = None, as_of=None) -> DataFrame:
    """Priced, merged quote rows of each run's wanted symbols, ready to write to the snapshot."""
    src = responses if run_id is None else responses.where(F.col("run_id") == run_id)
    rows = quote_rows(priced_rows(merge_providers(src, writer)), writer, as_of)
    return rows


def run_counts(runs: DataFrame, wanted: DataFrame, rows: DataFrame) -> DataFrame:
    """Per run: wanted symbols, how many of them got a row, and the difference as failed."""
    requested = wanted.groupBy("run_id").agg(F.count(F.lit(1)).alias("requested"))
    updated = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("updated"))
    out = runs.join(requested, "run_id", "left").join(updated, "run_id", "left")
    req = F.coalesce(F.col("requested"), F.lit(0)).cast("bigint")
    upd = F.coalesce(F.col("updated"), F.lit(0)).cast("bigint")
    return out.select("run_id", req.alias("requested"), upd.alias("updated"), (req - upd).alias("failed"))


def refresh_summary(responses: DataFrame) -> DataFrame:
    """Per refresh run with a primary response: symbols requested, rows accepted, and failed."""
    refresh = responses.where(F.col("run_id").startswith("refresh"))
    runs = refresh.where(F.col("provider") == "primary").select("run_id").distinct()
    return run_counts(runs, wanted_symbols(refresh), enrich_symbols(refresh, "refresh"))


def vendor_coverage(responses: DataFrame, writer: str = "refresh") -> DataFrame:
    """Per run with a primary response: symbols wanted, merged rows fed by each vendor, rows
    merged and priced, and wanted symbols no counted vendor returned (``unmatched``).

    Built from the per-(run, symbol) merge, so each count is one partially aggregated
    ``groupBy('run_id')`` over rows already reduced to one per run and symbol."""
    runs = responses.where(F.col("provider") == "primary").select("run_id").distinct()
    wanted = wanted_symbols(responses).groupBy("run_id").agg(F.count(F.lit(1)).alias("_wanted"))
    merged = merge_providers(responses, writer)
    priced = F.col("symbol").isNotNull() & (F.col("symbol") != "") & truthy(F.col("price"))
    per_run = merged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_merged"),
        *[F.count_if(F.array_contains("sources", v)).alias(f"_{v}") for v in ("primary", "fallback", "profile")],
        F.count_if(priced).alias("_priced"))
    out = runs.join(wanted, "run_id", "left").join(per_run, "run_id", "left")

    def n(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return out.select("run_id", n("_wanted").alias("wanted"), n("_primary").alias("primary"),
                      n("_fallback").alias("fallback"), n("_profile").alias("profile"),
                      n("_merged").alias("merged"), n("_priced").alias("priced"),
                      (n("_wanted") - n("_merged")).alias("unmatched"))


def quote_accuracy(quotes: DataFrame, ticks: DataFrame) -> DataFrame:
    """Each vendor quote (run_id, provider, symbol, price, quoted_at) with its symbol's last trade up to that time.

    Quotes and trades are put in one order per symbol, and each quote takes the last trade before it."""
    def real(price):
        return (price > 0) & ~F.isnan(price)  # NaN sorts above every number

    quotes = quotes.where(real(F.col("price")))
    trades = ticks.where(real(F.col("price"))).join(quotes.select("symbol").distinct(), "symbol", "left_semi").select(
        "symbol", F.unix_micros("ts").alias("at"), F.lit(0).alias("kind"), "seq", F.struct("seq", "ts", "price").alias("trade"))
    asked = quotes.select("symbol", F.unix_micros("quoted_at").alias("at"), F.lit(1).alias("kind"), F.lit(0).cast("bigint").alias("seq"),
                          F.struct("run_id", "provider", "price", "quoted_at").alias("quote"))
    events = trades.unionByName(asked, allowMissingColumns=True)
    found = nearest(events, "symbol", ["at", "kind", "seq"], F.col("trade"), "last", chunk=TRADE_CHUNK_MICROS).where("kind = 1")
    price = F.col("quote.price")
    return found.select(
        "quote.run_id", "quote.provider", "symbol", "quote.price", "quote.quoted_at",
        F.col("last.seq").alias("trade_seq"), F.col("last.ts").alias("trade_at"), F.col("last.price").alias("trade_price"),
        ((F.col("at") - F.unix_micros("last.ts")) / 1e6).alias("age_seconds"), ((price - F.col("last.price")) / F.col("last.price") * 100).alias("off_percent"))
