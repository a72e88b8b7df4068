"""Listing downloads turned into ticker universe rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Venues whose listings form the universe, by market identifier code.
MAIN_EXCHANGES = ("XNYS", "XNAS")
# Security types that are not common stock.
EXCLUDED_TYPES = ("ETF", "ETN", "UNIT", "WARRANT")


def eligible_listings(listings: DataFrame) -> DataFrame:
    """Active stocks on the two main exchanges; a missing type passes."""
    return listings.where(
        F.col("primary_exchange").isin(*MAIN_EXCHANGES)
        & (F.col("market") == "stocks")
        & (F.col("active") == F.lit(True))
        & (F.col("type").isNull() | ~F.col("type").isin(*EXCLUDED_TYPES)))


def listing_rows(eligible: DataFrame) -> DataFrame:
    """Eligible listings as ticker rows: XNYS maps to NYSE, everything else to NASDAQ."""
    return eligible.select(
        "run_id", "page", "pos",
        F.col("ticker").alias("symbol"), F.col("name").alias("security_name"),
        F.when(F.col("primary_exchange") == "XNYS", F.lit("NYSE")).otherwise(F.lit("NASDAQ")).alias("exchange"),
        F.lit("N").alias("etf"))


def ticker_summary(listings: DataFrame, rows: DataFrame) -> DataFrame:
    """Per run: kept pages, listings fetched, eligible rows and distinct symbols written."""
    fetched = listings.groupBy("run_id").agg(F.countDistinct("page").alias("pages"),
                                             F.count(F.lit(1)).alias("fetched"))
    elig = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("eligible"),
                                      F.countDistinct("symbol").alias("written"))
    out = fetched.join(elig, "run_id", "left")
    return out.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                  for c in ("pages", "fetched", "eligible", "written")])


def universe_changes(tickers: DataFrame, listings: DataFrame, rows: DataFrame) -> DataFrame:
    """Tickers that one complete listing run would add or correct, and stored ones it no longer lists.

    ``listings`` are the run's records, ``rows`` its eligible ones. A stored ticker that is still listed but not
    eligible is ``ineligible``, one that is not listed at all ``delisted``."""
    latest = rows.where("symbol is not null").groupBy("symbol").agg(F.max_by(F.struct("security_name", "exchange"), F.struct("page", "pos")).alias("new"))
    listed = listings.where("ticker is not null").select(F.col("ticker").alias("symbol"), F.lit(True).alias("listed")).distinct()
    stored = tickers.select("symbol", F.struct("security_name", "exchange").alias("old"))
    both = stored.join(latest, "symbol", "full_outer").join(listed, "symbol", "left")
    change = (F.when(F.col("old").isNull(), "added")
              .when(F.col("new").isNotNull(), F.when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
              .otherwise(F.when(F.col("listed"), "ineligible").otherwise("delisted")))
    return both.withColumn("change", change).where("change is not null").select(
        "symbol", "change", F.col("old.security_name").alias("old_name"), F.col("new.security_name").alias("new_name"),
        F.col("old.exchange").alias("old_exchange"), F.col("new.exchange").alias("new_exchange"))


def unlisted_symbols(listed: DataFrame, uses: dict[str, DataFrame]) -> DataFrame:
    """Symbols in use that are not listed: their rows in each table of ``uses``, and the listed symbols that they
    equal but for outer spaces and the case of A to Z (``listed_as``)."""
    def plain(symbol):
        return F.translate(F.trim(symbol), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")

    counts = None
    for name, rows in uses.items():
        # Counted before they are shuffled, so that a much-used symbol costs a row per task.
        found = rows.where("symbol is not null").groupBy("symbol").agg(F.count(F.lit(1)).alias(name)).join(listed, "symbol", "left_anti")
        counts = found if counts is None else counts.unionByName(found, allowMissingColumns=True)
    counts = counts.groupBy("symbol").agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in uses))
    alike = listed.groupBy(plain("symbol").alias("plain")).agg(F.array_sort(F.collect_set("symbol")).alias("listed_as"))
    return counts.withColumn("plain", plain("symbol")).join(alike, "plain", "left").select(
        "symbol", *uses, F.coalesce("listed_as", F.array().cast("array<string>")).alias("listed_as"))
