"""Streaming jobs against batch computations of the same rows, including a restart from the
same checkpoint after more ticks land."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from stockweave.functions.calendar import with_market_session
from stockweave.sources.tables import SCHEMAS

DAY = dt.datetime(2024, 3, 28)  # a Thursday; New York is UTC-4


def at(hours, minutes=0, seconds=0):
    return DAY + dt.timedelta(hours=hours, minutes=minutes, seconds=seconds)


# Made-up ticks: two landings. Times are UTC; sessions are judged on the New York clock.
FIRST = [
    (1, at(8, 1), "AAA", 10.0, 5),        # pre-market bucket 08:00 UTC (15 minutes)
    (2, at(8, 14), "AAA", 10.5, 5),       # same bucket, later: wins
    (3, at(8, 16), "AAA", 10.7, 5),       # next pre-market bucket
    (4, at(13, 31), "AAA", 11.0, 10),     # regular bucket 13:30 (5 minutes)
    (5, at(13, 31), "AAA", 11.2, 10),     # same ts, higher seq: wins
    (6, at(13, 36), "BBB", None, 10),     # NULL price: gated in, never a quote
    (7, at(2), "AAA", 9.0, 1),            # 22:00 New York the day before: closed
]
SECOND = [
    (5, at(13, 31), "AAA", 11.2, 10),     # redelivered copy
    (8, at(13, 33), "AAA", 11.4, 10),     # later in the 13:30 bucket: wins
    (9, at(20, 5), "AAA", 12.0, 3),       # after hours 16:05 New York, bucket 20:00 (30 minutes)
    (10, at(20, 40), "AAA", 12.5, 3),     # next after-hours bucket
]


def land(spark, folder, rows):
    ticks = spark.createDataFrame(rows, SCHEMAS["quote_ticks"]).coalesce(1)
    ticks.write.mode("append").parquet(f"{folder}/quote_ticks.parquet")


def base_folder(spark):
    folder = tempfile.mkdtemp(prefix="stockweave-stream-test-")
    spark.createDataFrame([(dt.date(2024, 3, 29), "Good Friday")], SCHEMAS["us_market_holidays"]) \
        .write.parquet(f"{folder}/us_market_holidays.parquet")
    return folder


def test_snapshot_stream_resumed_equals_one_pass(spark, data_root):
    from stockweave.streaming import snapshot as SS

    source = f"{data_root}/sf0.01"
    responses = spark.read.parquet(f"{source}/provider_responses.parquet")
    order = responses.groupBy("run_id").agg(F.min("seq").alias("first")).orderBy("first").collect()
    early = [r.run_id for r in order[: len(order) // 2]]

    def folder_with(parts):
        folder = tempfile.mkdtemp(prefix="stockweave-stream-test-")
        for name in ("stocks", "us_market_holidays", "stock_tickers"):
            spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
        for part in parts:
            part.coalesce(1).write.mode("append").parquet(f"{folder}/provider_responses.parquet")
        return folder

    first_half = responses.where(F.col("run_id").isin(*early))
    second_half = responses.where(~F.col("run_id").isin(*early))

    one_pass = SS.stream_snapshot(spark, folder_with([responses]))

    folder = folder_with([first_half])
    state = tempfile.mkdtemp(prefix="stockweave-stream-state-")
    ck, out = f"{state}/checkpoint", f"{state}/output"
    SS.stream_snapshot(spark, folder, checkpoint=ck, output=out)
    second_half.coalesce(1).write.mode("append").parquet(f"{folder}/provider_responses.parquet")
    resumed = SS.stream_snapshot(spark, folder, checkpoint=ck, output=out)

    expected = sorted(map(repr, one_pass.collect()))
    assert sorted(map(repr, resumed.collect())) == expected
    stored = sorted(map(repr, spark.read.parquet(f"{source}/stocks.parquet").collect()))
    assert expected != stored
