"""Keeping the snapshot current as vendor responses land.

Responses are read as a file stream; every refresh run lands whole in one file, so a
micro-batch never holds half a run. A batch writes only its updates, one row per symbol it priced, under
its batch id. The snapshot is put together when it is read: the stored table it started from, with each symbol's
latest update. Every few batches the whole snapshot is written as a new base, so that readers have few
updates to merge.

An update is ignored when the stored row is newer than its stamp. Applied one after another,
updates therefore leave per symbol the one with the latest stamp (then the latest run), provided
that stamp is not older than the stored row. That holds for any grouping of the updates, so a batch needs not know the
snapshot before it, and a replayed batch changes nothing.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockweave.operators import reconcile as Q
from stockweave.operators.reports import delta_symbols, top_gainers, top_losers, top_volume
from stockweave.operators.snapshot import STOCK_TYPES, latest_by_key, upsert
from stockweave.plans.common import tables
from stockweave.sources.tables import STOCKS_COLUMNS, SCHEMAS
from stockweave.streaming.common import path_exists, read_stream, run_available, stream_dirs

UPDATE_COLUMNS = [c for c in Q.REFRESH_SENDS if c != "symbol"] + ["run_id", "run_order"]
_UPDATES = ", ".join(["symbol string", *(f"{c} {STOCK_TYPES[c]}" for c in Q.REFRESH_SENDS if c != "symbol"), "run_id string", "run_order bigint"])
# Batches between two bases.
COMPACT_EVERY = 20


def batch_updates(responses: DataFrame) -> DataFrame:
    """Refresh rows of the runs in ``responses``, stamped with each run's last fetch time,
    reduced to the update with the latest stamp (then latest run) per symbol."""
    refresh = responses.where(F.col("run_id").startswith("refresh"))
    runs = refresh.groupBy("run_id").agg(F.min("seq").alias("run_order"), F.max("fetched_at").alias("stamp"))
    rows = Q.enrich_symbols(refresh, "refresh").drop("updated_at").join(
        runs.select("run_id", "run_order", F.col("stamp").alias("updated_at")), "run_id")
    return latest_by_key(rows, "symbol", ["updated_at", "run_order"], UPDATE_COLUMNS)


def apply_if_newer(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert refresh updates, skipping those older than the stored row's ``updated_at``."""
    stored = snapshot.select("symbol", F.col("updated_at").alias("_stored_at"))
    keep = updates.join(stored, "symbol", "left").where(
        F.col("_stored_at").isNull() | (F.col("_stored_at") <= F.col("updated_at"))).drop("_stored_at")
    return upsert(snapshot, keep, Q.REFRESH_SENDS, STOCKS_COLUMNS)


class SnapshotLog:
    """A base table and the updates of each batch since, under one folder.

    Every finished write adds a row to the log: its kind, its batch and its folder. What a stopped
    batch left behind is in no row, so nobody reads it."""

    def __init__(self, spark, folder: str, initial: DataFrame, compact_every: int = COMPACT_EVERY):
        self.spark, self.folder, self.initial, self.compact_every = spark, folder, initial, compact_every

    def written(self, kind: str, upto: int | None = None) -> dict[int, str]:
        """The folder that each batch wrote, one row of the log per batch."""
        if not path_exists(self.spark, f"{self.folder}/log"):
            return {}  # nothing written yet; a log that can't be read raises
        log = self.spark.read.schema("kind string, batch_id bigint, path string").parquet(f"{self.folder}/log").where(F.col("kind") == kind)
        return {r.batch_id: r.path for r in sorted(log.collect()) if upto is None or r.batch_id <= upto}

    def write(self, kind: str, batch_id: int, rows: DataFrame) -> str:
        path = f"{self.folder}/{kind}/batch={batch_id}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        row = self.spark.range(1).select(F.lit(kind).alias("kind"), F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(path).alias("path"))
        row.coalesce(1).write.mode("append").parquet(f"{self.folder}/log")
        return path

    def snapshot(self, upto: int | None = None) -> DataFrame:
        """The snapshot after all finished batches, or after batch ``upto``."""
        bases, updates = self.written("base", upto), self.written("updates", upto)
        start = max(bases, default=-1)
        base = self.spark.read.schema(SCHEMAS["stocks"]).parquet(bases[start]) if bases else self.initial.select(*STOCKS_COLUMNS)
        later = [path for batch, path in updates.items() if batch > start]
        if not later:
            return base
        rows = self.spark.read.schema(_UPDATES).parquet(*later)
        return apply_if_newer(base, latest_by_key(rows, "symbol", ["updated_at", "run_order"], UPDATE_COLUMNS))

    def add(self, batch_id: int, updates: DataFrame) -> DataFrame:
        """Write a batch's updates and, if enough have gathered, a new base. Returns the updates as written."""
        path = self.write("updates", batch_id, updates.select("symbol", *UPDATE_COLUMNS))
        if batch_id - max(self.written("base"), default=-1) >= self.compact_every:
            self.write("base", batch_id, self.snapshot(batch_id))
        return self.spark.read.schema(_UPDATES).parquet(path)


def _number(value) -> float | None:
    return None if value is None or math.isnan(value) else value


class ActiveSymbols:
    """The most active symbols of a snapshot that changes in no other symbol.

    Beside each ranking's first quotes, ``spare`` more are held. Quotes left out do not change and rank behind the
    last one held when the table was read. So the rankings are exact while enough of the held quotes stand before that
    edge, and a batch looks at a few hundred rows; when too few do, the snapshot is read again."""

    # Share of the wanted symbols, the ranking, and a quote's place in it (None: not ranked).
    RANKINGS = (
        (0.5, top_volume, lambda q: None if q["volume"] is None else (-q["volume"], q["symbol"])),
        (0.3, top_gainers, lambda q: None if _number(q["change_percent"]) is None else (-q["change_percent"], q["symbol"])),
        (0.2, top_losers, lambda q: None if _number(q["change_percent"]) is None else (q["change_percent"], q["symbol"])),
    )
    FIELDS = "symbol string, volume bigint, change_percent double, updated_at timestamp"

    def __init__(self, log: SnapshotLog, n: int, spare: int):
        self.log, self.n, self.spare, self.reads = log, n, spare, 0
        self.held: dict[str, dict] = {}
        self.edges: list[tuple | None] = []

    def _places(self, place) -> list[tuple]:
        return sorted(p for p in map(place, self.held.values()) if p is not None)

    def _exact(self) -> bool:
        for (share, _, place), edge in zip(self.RANKINGS, self.edges):
            places, k = self._places(place), math.floor(share * self.n)
            if edge is not None and k and (len(places) < k or places[k - 1] > edge):
                return False
        return bool(self.edges)

    def _read(self, stocks: DataFrame) -> None:
        sizes = [math.floor(share * self.n) + self.spare for share, _, _ in self.RANKINGS]
        first = [rank(stocks, k).select("symbol") for (_, rank, _), k in zip(self.RANKINGS, sizes)]
        symbols = first[0].union(first[1]).union(first[2]).distinct()
        rows = stocks.select("symbol", "volume", "change_percent", "updated_at").join(symbols, "symbol", "left_semi").collect()
        self.held, self.reads = {r.symbol: r.asDict() for r in rows}, self.reads + 1
        # A ranking that is shorter than asked for leaves nothing out.
        self.edges = [places[k - 1] if len(places := self._places(place)) >= k else None for (_, _, place), k in zip(self.RANKINGS, sizes)]

    def wanted(self, before: int) -> DataFrame:
        """The symbols to refresh, as the batches before ``before`` left them."""
        if not self._exact():
            self._read(self.log.snapshot(before - 1))
        held = self.log.spark.createDataFrame([tuple(q.values()) for q in self.held.values()], self.FIELDS)
        return delta_symbols(held, self.n).select("symbol")

    def follow(self, updates: DataFrame) -> None:
        """Take over what a batch wrote: one row per wanted symbol at most."""
        for row in updates.select("symbol", "volume", "change_percent", "updated_at").collect():
            stored = self.held[row.symbol]
            if stored["updated_at"] is None or stored["updated_at"] <= row.updated_at:
                self.held[row.symbol] = row.asDict()


def _run(spark, base, log, on_batch, checkpoint, max_files_per_trigger):
    stream = read_stream(spark, base, "provider_responses", max_files_per_trigger)
    q = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_available(q)
    return log.snapshot()


def stream_snapshot(spark, base, checkpoint: str | None = None, output: str | None = None,
                    max_files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY):
    """Apply every refresh run as it lands; updates older than the stored row are ignored."""
    checkpoint, output = stream_dirs(spark, "snapshot", checkpoint, output)
    log = SnapshotLog(spark, output, tables(spark, base).stocks, compact_every)
    return _run(spark, base, log, lambda batch, number: log.add(number, batch_updates(batch)), checkpoint, max_files_per_trigger)


def stream_delta_refresh(spark, base, n: int = 100, checkpoint: str | None = None, output: str | None = None,
                         max_files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY, spare: int = 200):
    """Each batch refreshes only the currently most active symbols (top volume, gainers and
    losers of the snapshot before it) from the newly landed refresh runs.

    ``spare`` more quotes than needed are held of each ranking, so that the snapshot is seldom read for them."""
    checkpoint, output = stream_dirs(spark, "delta_refresh", checkpoint, output)
    log = SnapshotLog(spark, output, tables(spark, base).stocks, compact_every)
    active = ActiveSymbols(log, n, spare)

    def on_batch(batch: DataFrame, number: int) -> None:
        wanted = active.wanted(number)
        active.follow(log.add(number, batch_updates(batch).join(wanted, "symbol", "left_semi")))

    return _run(spark, base, log, on_batch, checkpoint, max_files_per_trigger)
