"""Vendor health over the response log: consecutive failures and a breaker flag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockweave.sources.responses import usable_status

BREAKER_THRESHOLD = 10


# Responses are split into chunks of this many consecutive ``seq`` values (the table's landing
# order, unique), so a window partition never holds more rows than this, however many responses
# one run sends to one vendor.
CHUNK_SEQS = 1 << 20


def provider_health(responses: DataFrame, threshold: int = BREAKER_THRESHOLD,
                    providers=("primary", "fallback", "profile"), chunk_seqs: int = CHUNK_SEQS) -> DataFrame:
    """Per response of the quote vendors: failures since the last success in its run and
    vendor (0 on a success), and ``tripped`` from the first response reaching ``threshold``
    onward, even after later successes.

    A run's responses to one vendor, in ``seq`` order, are cut into chunks of ``chunk_seqs``
    consecutive ``seq`` values. Inside a chunk, windows give each response its position and
    the position of the last success so far. A per-chunk summary (one row per chunk) carries
    across chunks how many responses came before, where the last earlier success was, and
    whether the breaker already tripped. A response's failures are its position minus the
    position of the last success at or before it; all are exact, and no task ever holds more
    than one chunk of a run, so a run with a huge share of the log spreads over many tasks."""
    group = ["run_id", "provider"]
    rows = responses.where(F.col("provider").isin(*providers)).select(
        "seq", "run_id", "provider",
        (~(usable_status(F.col("http_status")) & F.try_parse_json("body").isNotNull())).alias("_failed"),
        F.floor(F.col("seq") / F.lit(chunk_seqs)).alias("_chunk"))
    failed = F.col("_failed")
    in_chunk = Window.partitionBy(*group, "_chunk").orderBy("seq")
    so_far = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_pos", F.row_number().over(in_chunk))
    rows = rows.withColumn("_last_ok", F.max(F.when(~failed, F.col("_pos"))).over(so_far))

    # One row per chunk: its size, first and last success, and the longest failure run that
    # starts after a success inside it.
    chunks = rows.groupBy(*group, "_chunk").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.when(~failed, F.col("_pos"))).alias("_first_ok"),
        F.max(F.when(~failed, F.col("_pos"))).alias("_chunk_last_ok"),
        F.max(F.when(failed, F.col("_pos") - F.col("_last_ok"))).alias("_inner_max"))
    earlier = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    # Position of the last success before the chunk (0: none since the run began).
    chunks = chunks.withColumn("_prev_ok", F.coalesce(
        F.max(F.col("_offset") + F.col("_chunk_last_ok")).over(earlier), F.lit(0)))
    leading = F.coalesce(F.col("_first_ok") - 1, F.col("_n"))
    carry = F.col("_offset") - F.col("_prev_ok")
    chunks = chunks.withColumn("_max_failures", F.greatest(
        F.when(leading > 0, carry + leading), F.col("_inner_max")))
    chunks = chunks.withColumn("_tripped_before", F.coalesce(
        F.max(F.col("_max_failures") >= threshold).over(earlier), F.lit(False)))

    joined = rows.join(chunks.select(*group, "_chunk", "_offset", "_prev_ok", "_tripped_before"),
                       [*group, "_chunk"])
    position = F.col("_offset") + F.col("_pos")
    last_ok = F.coalesce(F.col("_offset") + F.col("_last_ok"), F.col("_prev_ok"))
    joined = joined.withColumn("failures", F.when(failed, position - last_ok).otherwise(F.lit(0)).cast("bigint"))
    tripped = F.col("_tripped_before") | F.max(F.col("failures") >= threshold).over(so_far)
    return joined.select("seq", "run_id", "provider", "failures", tripped.alias("tripped"))


def run_latency(responses: DataFrame) -> DataFrame:
    """Per run and vendor: responses, first and last time, seconds between them, retries and failed calls.

    A retry directly follows a failed response to the same request. So each failed response has one, unless it is
    the last of its request, and counts per request are enough: nothing is sorted."""
    status = F.col("http_status")
    failed = ~F.coalesce(status.between(200, 299), F.lit(False)) | F.try_parse_json("body").isNull()
    rows = responses.select("run_id", "provider", "requested_symbols", "trade_date", "page", "seq", "fetched_at", failed.alias("failed"))
    requests = rows.groupBy("run_id", "provider", "requested_symbols", "trade_date", "page").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("failed"), F.max_by("failed", "seq").cast("int").alias("given_up"),
        F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at"))
    first, last = F.min("first_at"), F.max("last_at")
    return requests.groupBy("run_id", "provider").agg(
        F.sum("n").alias("responses"), first.alias("first_at"), last.alias("last_at"),
        ((F.unix_micros(last) - F.unix_micros(first)) / 1e6).alias("elapsed_seconds"),
        F.sum(F.col("failed") - F.col("given_up")).alias("retries"), F.sum("failed").alias("failed_calls"))
