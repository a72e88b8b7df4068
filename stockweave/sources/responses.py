"""Landed vendor responses turned into typed rows.

``provider_responses`` holds one row per HTTP response a vendor returned: the run it belongs
to, the vendor role (primary, fallback, profile, candidates, bars, listings), the HTTP status
and the body as text. Bodies are parsed once into variants, unwrapped according to each
vendor's envelope and exploded into one row per record. Duplicate landings and retries are
resolved by landing order (``seq``), the way a last-write-wins map in a polling job would.

Everything here is a narrow projection of the responses table followed by row-local variant
expressions, so work spreads over all responses; the only shuffles are the per-key
``max_by`` aggregations that pick a winning record, which combine map-side first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockweave.functions import json as J
from stockweave.functions.numbers import lenient_number

QUOTE_PROVIDERS = ("primary", "fallback", "profile", "candidates")


def usable_status(status: Column) -> Column:
    return status.isNotNull() & (status >= 200) & (status <= 299)


def _parsed(responses: DataFrame, providers) -> DataFrame:
    return (responses.where(F.col("provider").isin(*providers))
            .withColumn("_v", F.try_parse_json("body")))


def _record_list(provider: Column, v: Column) -> Column:
    def arr(path):
        return F.try_variant_get(v, path, "array<variant>")

    return (F.when(provider == "primary", F.coalesce(arr("$"), arr("$.data"), arr("$.quotes")))
            .when(provider == "fallback", F.coalesce(arr("$"), F.when(J.is_object(v), F.array(v))))
            .otherwise(arr("$")))


def response_records(responses: DataFrame, providers=QUOTE_PROVIDERS) -> DataFrame:
    """One row per JSON-object record of every usable response, with the record as a variant
    ``rec`` and the response's ``seq``, ``run_id``, ``provider``, ``fetched_at``,
    ``requested_symbols`` and the record's ``pos`` in its list."""
    parsed = _parsed(responses, providers).where(usable_status(F.col("http_status")) & F.col("_v").isNotNull())
    exploded = parsed.select(
        "seq", "run_id", "provider", "fetched_at", "requested_symbols",
        F.posexplode(_record_list(F.col("provider"), F.col("_v"))).alias("pos", "rec"))
    return exploded.where(J.is_object(F.col("rec")))


def unwrap_responses(responses: DataFrame) -> DataFrame:
    """Every usable quote-vendor response as one row per record, record as JSON text."""
    recs = response_records(responses)
    return recs.select("seq", "run_id", "provider", F.col("pos").cast("int").alias("pos"),
                       F.to_json("rec").alias("record"))


def record_symbol(rec: Column) -> Column:
    """A record's ``symbol`` member as exact text; NULL or empty means no symbol."""
    sym = J.raw_text(rec, "symbol")
    m = J.member(rec, "symbol")
    return F.when(m.isNotNull() & (J.kind(m) != "VOID") & (sym != ""), sym)


def _pick_latest(df: DataFrame, keys, order_cols=("seq", "pos")) -> DataFrame:
    """Keep, per key, the row with the highest ``seq`` then ``pos``.

    ``max_by`` over a struct aggregates partially before the shuffle, so a key repeated in
    many responses costs one row per task, not one per record.
    """
    value_cols = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in value_cols])
    ordering = F.struct(*[F.col(c) for c in order_cols])
    out = df.groupBy(*keys).agg(F.max_by(packed, ordering).alias("_w"))
    return out.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in value_cols])


def latest_per_symbol(responses: DataFrame) -> DataFrame:
    """The record a last-write-wins map keeps per run, vendor and symbol: its seq and pos."""
    recs = response_records(responses, ("primary", "fallback", "profile"))
    keyed = recs.select("run_id", "provider", record_symbol(F.col("rec")).alias("symbol"),
                        "seq", F.col("pos").cast("int").alias("pos")).where(F.col("symbol").isNotNull())
    return _pick_latest(keyed, ["run_id", "provider", "symbol"])


PRIMARY_FIELDS = {
    "price": ("price",),
    "open": ("open",),
    "high": ("high",),
    "low": ("low",),
    "change_percent": ("change_percent", "changePercent"),
    "previous_close": ("previousClose", "previous_close"),
    "volume": ("volume",),
    "average_volume": ("averageVolume", "average_volume"),
    "relative_volume": ("relative_volume",),
    "market_cap": ("market_cap", "marketCap"),
    "shares_float": ("shares_float", "sharesOutstanding"),
}
PRIMARY_NAME_ALIASES = ("name", "longName", "shortName")


def primary_fields(r: Column, with_record: bool = True) -> list[Column]:
    """A primary record's typed fields: name, the numeric fields and the record as JSON text."""
    cols = [J.first_text(r, *PRIMARY_NAME_ALIASES).alias("name"),
            *[J.first_number(r, *aliases).alias(out) for out, aliases in PRIMARY_FIELDS.items()]]
    return cols + [F.to_json(r).alias("record")] if with_record else cols


def primary_quotes(responses: DataFrame) -> DataFrame:
    """Primary-vendor quotes, aliases resolved, one row per run and symbol (latest record)."""
    recs = response_records(responses, ("primary",))
    r = F.col("rec")
    typed = recs.select(
        "run_id", record_symbol(r).alias("symbol"), "seq", "pos", *primary_fields(r),
    ).where(F.col("symbol").isNotNull())
    out = _pick_latest(typed, ["run_id", "symbol"])
    return out.select("run_id", "symbol", "name", *PRIMARY_FIELDS.keys(), "record", "seq", "pos")


FALLBACK_FIELDS = {"price": "close", "open": "open", "high": "high", "low": "low",
                   "volume": "volume", "change_percent": "percent_change"}


def fallback_fields(r: Column, with_record: bool = True) -> list[Column]:
    """A fallback record's fields: name, the text numbers read leniently and the record as JSON."""
    cols = [J.text(r, "name").alias("name"),
            *[lenient_number(J.raw_text(r, src)).alias(out) for out, src in FALLBACK_FIELDS.items()]]
    return cols + [F.to_json(r).alias("record")] if with_record else cols


def fallback_quotes(responses: DataFrame) -> DataFrame:
    """Fallback-vendor quotes whose numbers arrive as text, read leniently, one row per run
    and symbol. Zero, junk, NaN and Infinity become NULL."""
    recs = response_records(responses, ("fallback",))
    r = F.col("rec")
    typed = recs.select(
        "run_id", record_symbol(r).alias("symbol"), "seq", "pos", *fallback_fields(r),
    ).where(F.col("symbol").isNotNull())
    out = _pick_latest(typed, ["run_id", "symbol"])
    return out.select("run_id", "symbol", "name", *FALLBACK_FIELDS.keys(), "record", "seq", "pos")


def clean_numeric_columns(responses: DataFrame) -> DataFrame:
    """Each text number member of every fallback record with its lenient reading."""
    recs = response_records(responses, ("fallback",))
    r = F.col("rec")
    fields = ["close", "open", "high", "low", "volume", "percent_change"]
    per_field = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), J.member(r, f).isNotNull().alias("present"),
                 J.raw_text(r, f).alias("raw")) for f in fields]))
    out = recs.select("seq", F.col("pos").cast("int").alias("pos"), per_field.alias("m"))
    out = out.where("m.present").select("seq", "pos", "m.field", "m.raw")
    return out.withColumn("value", lenient_number(F.col("raw")))


def profile_fields(r: Column, with_record: bool = True) -> list[Column]:
    """A profile record's fields: name, price, market cap, share count and the record as JSON."""
    cols = [J.text(r, "companyName").alias("name"),
            J.number(r, "price").alias("price"),
            J.first_number(r, "mktCap", "marketCap").alias("market_cap"),
            J.number(r, "sharesOutstanding").alias("shares_float")]
    return cols + [F.to_json(r).alias("record")] if with_record else cols


def company_profiles(responses: DataFrame, single_lookup: bool = False) -> DataFrame:
    """Company-profile records as name, price, market cap and share count per run and symbol.

    With ``single_lookup`` a response that asked for exactly one symbol contributes only its
    first element, filed under the requested symbol (the screen's per-symbol lookup)."""
    recs = response_records(responses, ("profile",))
    r = F.col("rec")
    sym = record_symbol(r)
    if single_lookup:
        single = F.size(F.col("requested_symbols")) == 1
        recs = recs.where(~single | (F.col("pos") == 0))
        sym = F.when(single, F.element_at("requested_symbols", 1)).otherwise(sym)
    typed = recs.select(
        "run_id", sym.alias("symbol"), "seq", "pos", *profile_fields(r),
    ).where(F.col("symbol").isNotNull() & (F.col("symbol") != ""))
    out = _pick_latest(typed, ["run_id", "symbol"])
    return out.select("run_id", "symbol", "name", "price", "market_cap", "shares_float", "record", "seq", "pos")


def candidate_symbols(responses: DataFrame) -> DataFrame:
    """The ordered symbol list of each screen run's latest usable candidates response."""
    parsed = _parsed(responses, ("candidates",))
    arr = F.try_variant_get(F.col("_v"), "$", "array<variant>")
    usable = parsed.where(usable_status(F.col("http_status")) & arr.isNotNull())
    latest = usable.groupBy("run_id").agg(F.max("seq").alias("seq"))
    chosen = usable.join(latest, ["run_id", "seq"], "left_semi")

    def pick(e):
        s, t = J.text(e, "symbol"), J.text(e, "ticker")
        return F.when(s != "", s).when(t != "", t)

    kept = F.filter(F.transform(F.try_variant_get(F.col("_v"), "$", "array<variant>"), pick),
                    lambda x: x.isNotNull())
    return chosen.select("run_id", F.posexplode(kept).alias("pos", "symbol")).select(
        "run_id", F.col("pos").cast("int").alias("pos"), "symbol")


BAR_FIELDS = {"open": "o", "high": "h", "low": "l", "close": "c", "volume": "v", "vwap": "vw"}


def daily_bars(responses: DataFrame) -> DataFrame:
    """Whole-market daily bar pages as one bar per trade date and symbol.

    A page counts when its status is 2xx, its body parses, ``status`` is exactly ``OK`` and it
    has a ``results`` array. Among all usable pages of a date the record from the latest
    landing, then the latest array position, wins. ``record`` keeps the bar as JSON text.
    """
    parsed = _parsed(responses, ("bars",))
    v = F.col("_v")
    results = F.try_variant_get(v, "$.results", "array<variant>")
    usable = parsed.where(usable_status(F.col("http_status")) & (J.text(v, "status") == "OK") & results.isNotNull())
    recs = usable.select("trade_date", "seq", F.posexplode(results).alias("pos", "rec"))
    keyed = recs.select("trade_date", J.text(F.col("rec"), "T").alias("symbol"), "seq", "pos", "rec").where(
        F.col("symbol").isNotNull() & (F.col("symbol") != "") & F.col("trade_date").isNotNull())
    # Only the winning record of each (trade_date, symbol) is typed, after the exchange.
    won = _pick_latest(keyed, ["trade_date", "symbol"])
    r = F.col("rec")
    return won.select(
        "trade_date", "symbol",
        *[J.number(r, src).alias(out) for out, src in BAR_FIELDS.items()],
        J.long_number(r, "t").alias("bar_time_ms"),
        J.long_number(r, "n").alias("num_trades"),
        F.to_json(r).alias("record"),
    )


def listing_pages(responses: DataFrame) -> DataFrame:
    """(run_id, page, seq) of the pages that count of each ticker-sync run: the good ones from page 0 up to the first
    failed or missing page. Bodies are only looked at row by row; what is shuffled is three numbers a response."""
    pages = _parsed(responses, ("listings",)).where(F.col("page") >= 0)
    good = usable_status(F.col("http_status")) & F.try_variant_get(F.col("_v"), "$.results", "array<variant>").isNotNull()
    latest = pages.groupBy("run_id", "page").agg(F.max(F.struct("seq", F.coalesce(good, F.lit(False)).alias("good"))).alias("last"))
    latest = latest.where("last.good").select("run_id", "page", "last.seq")
    # Sorted good pages form an unbroken run from page 0 exactly while each page equals its position.
    pages = latest.groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("page", "seq"))).alias("pages"))
    return pages.select("run_id", F.inline(F.filter("pages", lambda p, i: p["page"] == i)))


def ticker_listings(responses: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Listing records of each ticker-sync run, pages taken from 0 up to the first failed or
    missing page (and at most ``max_pages`` pages)."""
    pages = listing_pages(responses)
    if max_pages is not None:
        pages = pages.where(F.col("page") < max_pages)
    kept = _parsed(responses, ("listings",)).join(pages, ["run_id", "page", "seq"], "left_semi")
    results = F.try_variant_get(F.col("_v"), "$.results", "array<variant>")
    recs = kept.select("run_id", "page", F.posexplode(results).alias("pos", "rec"))
    r = F.col("rec")
    return recs.select(
        "run_id", F.col("page").cast("int").alias("page"), F.col("pos").cast("int").alias("pos"),
        J.text(r, "ticker").alias("ticker"), J.text(r, "name").alias("name"),
        J.text(r, "market").alias("market"), J.text(r, "primary_exchange").alias("primary_exchange"),
        J.text(r, "type").alias("type"), J.boolean(r, "active").alias("active"),
    )
