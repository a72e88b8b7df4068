"""Hard negatives: for an anchor and one of its nearest vectors of the same label, vectors of other labels that
score almost as high.

Anchors are clustered by direction. The angle between a vector and the centre of a cluster, less the width of the
cluster, bounds what the vector can score with any member; so candidates are sorted by that bound once per
cluster, and every member walks the shared list until the bound falls below what it has found. The list lies
in blocks, and a grid of tasks deals groups of anchors and groups of vectors to each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockweave.llm.text import stored

BLOCK_VECTORS, BLOCK_SEEKERS = 8192, 1024
# Anchors that cluster centres are learned from, and members per cluster that are aimed at. Both affect speed only.
SAMPLED_ANCHORS, CLUSTER_MEMBERS = 4096, 2048
_STEP = 1024  # candidates a cluster looks at before it checks again who is done
_LEAST, _MOST = -(2**62), 2**62
_COLUMNS = ("number", "place", "id", "label", "low", "high")
_BLOCK = "block long, n int, dims int, keys binary, parts binary"


def _valid(vectors: DataFrame, scale: float) -> DataFrame:
    """(id, label, parts) of the rows that take part, with components floor(scale * x)."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return rows.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), parts.alias("parts"))


def _grid(lists: pa.ListArray) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    sizes = lists.value_lengths().to_numpy()
    grid = np.zeros((len(sizes), int(sizes.max(initial=0))))
    grid[np.arange(grid.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return grid


def _directions(grid: np.ndarray) -> np.ndarray:
    return grid / np.maximum(np.linalg.norm(grid, axis=1, keepdims=True), 1e-300)


def _blocks(rows: DataFrame, most: int) -> DataFrame:
    """Rows packed into blocks of at most ``most``, none of which holds two clusters."""
    keys = [c for c in _COLUMNS if c in rows.columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            grid, cluster = _grid(batch.column("parts")), batch.column("cluster").to_numpy()
            edges = {*range(0, len(grid), most), *(np.flatnonzero(np.diff(cluster)) + 1).tolist(), len(grid)}
            kind = "i2" if np.abs(grid).max(initial=0) < 2**15 else "i8"
            kinds, edges = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in keys]), sorted(edges)
            for a, b in zip(edges, edges[1:]):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], t) for x, t in ((block, pa.int64()), (b - a, pa.int32()), (grid.shape[1], pa.int32()),
                                                   (kinds[:, a:b].tobytes(), pa.binary()), (grid[a:b].astype(kind).tobytes(), pa.binary()))],
                    ["block", "n", "dims", "keys", "parts"])
                block += 1

    return rows.mapInArrow(run, _BLOCK)


def _opened(row: dict, side: str) -> tuple[np.ndarray, np.ndarray]:
    n, dims, parts = row[side + "n"], row[side + "dims"], row[side + "parts"]
    kind = np.int16 if len(parts) == 2 * n * dims else np.int64
    return np.frombuffer(row[side + "keys"], dtype=np.int64).reshape(-1, n), np.frombuffer(parts, dtype=kind).reshape(n, dims)


class Walk:
    """A block of seekers of one cluster, and the best each has found so far.

    A seeker looks for the ``k`` highest scores from low to high among vectors with its own label
    (``same``) or with another; ties go to the smaller id, and a vector with its own id is no candidate."""

    def __init__(self, keys: np.ndarray, parts: np.ndarray, k: int, same: bool):
        self.number, self.place, self.id, self.label, low, self.high = keys
        self.k, self.same, self.floor = k, same, low.copy()
        # Seekers of one anchor stand together and share its products.
        first = np.flatnonzero(np.r_[True, np.diff(self.number) != 0])
        self.anchor = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(self.number)]))
        self.parts = parts[first].astype(np.float64)
        self.norm, ways = np.linalg.norm(self.parts, axis=1), _directions(self.parts)
        self.centre = _directions(ways.mean(axis=0, keepdims=True))[0]
        self.width = np.arccos(np.clip(ways @ self.centre, -1, 1)).max()
        self.found = [np.zeros(0, dtype=np.int64)] * 3  # seeker, id, score

    def meet(self, keys: np.ndarray, parts: np.ndarray) -> None:
        """Walk the part of the cluster's list that a block of vectors holds."""
        ids, labels = keys
        dims = min(parts.shape[1], self.parts.shape[1])
        vectors, size = parts[:, :dims].astype(np.float64), np.linalg.norm(parts.astype(np.float64), axis=1)
        angle = np.arccos(np.clip(_directions(vectors) @ self.centre[:dims], -1, 1)) if dims == parts.shape[1] == self.parts.shape[1] else np.zeros(len(ids))
        # A little more than the bound, so that rounding never ends a walk too soon.
        bound = size * np.cos(np.maximum(angle - self.width, 0)) + 1e-6 * size
        order = np.argsort(-bound, kind="stable")
        top = float(self.norm.max(initial=0)) * float(size.max(initial=0))
        kind = np.float32 if top < 2**24 / max(dims, 1) ** 0.5 else np.float64 if top < 2**53 / max(dims, 1) ** 0.5 else object
        mine, vectors = self.parts[:, :dims].astype(kind), vectors.astype(kind)
        for start in range(0, len(order), _STEP):
            some = order[start:start + _STEP]
            reach = np.where(bound[some[0]] >= 0, self.norm * bound[some[0]], np.inf)
            able = np.flatnonzero(reach[self.anchor] >= self.floor)
            if not len(able):
                return
            rows, back = np.unique(self.anchor[able], return_inverse=True)
            score = (mine[rows] @ vectors[some].T)[back]
            fits = (score >= self.floor[able, None]) & (score <= self.high[able, None]) & (ids[some] != self.id[able, None])
            fits &= (labels[some] == self.label[able, None]) == self.same
            a, b = np.nonzero(fits)
            self._keep(able[a], ids[some[b]], score[a, b].astype(np.int64))

    def _keep(self, seeker: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        seeker, ids, score = (np.concatenate(x) for x in zip(self.found, (seeker, ids, score)))
        by = np.lexsort((ids, -score, seeker))
        seeker, ids, score = seeker[by], ids[by], score[by]
        rank = np.arange(len(seeker)) - np.searchsorted(seeker, seeker)
        last = rank == self.k - 1
        self.floor[seeker[last]] = score[last]
        self.found = [x[rank < self.k] for x in (seeker, ids, score)]

    def result(self) -> pa.RecordBatch:
        seeker, ids, score = self.found
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (self.number[seeker], self.place[seeker], ids, score)], ["number", "place", "found", "score"])


def _best(seekers: DataFrame, held: DataFrame, k: int, same: bool) -> DataFrame:
    """(number, place, rank, found, score): the k best vectors of each seeker."""
    spark = seekers.sparkSession
    parts = max(1, math.ceil(seekers.count() / BLOCK_SEEKERS))
    asked = seekers.repartitionByRange(parts, "cluster", "number").sortWithinPartitions("cluster", "number", "place")
    asked = stored(_blocks(asked, BLOCK_SEEKERS), "seekers")
    # Seekers and vectors meet in a grid of about as many tasks as a shuffle has: each side is copied
    # along one edge of the grid, and a seeker brings k rows per column at most, however many vectors there are.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = max(1, min(asked.count(), math.isqrt(tasks)))
    columns = max(1, min(held.count(), tasks // rows))

    def dealt(blocks: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return blocks.withColumn(own, F.pmod(F.xxhash64("block"), F.lit(n))).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)).cast("array<long>")))

    left = dealt(asked.select(*(F.col(c).alias(f"s_{c}") for c in asked.columns), F.col("block")), "row", rows, "column", columns).drop("block")
    pairs = left.join(dealt(held, "column", columns, "row", rows).hint("merge"), ["row", "column"]).drop("row", "column")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk, block = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names if c not in ("s_keys", "s_parts")}
                if row["s_block"] != block:  # the pairs of one block of seekers come one after another
                    if walk:
                        yield walk.result()
                    row |= {c: batch.column(c)[i].as_py() for c in ("s_keys", "s_parts")}
                    walk, block = Walk(*_opened(row, "s_"), k, same), row["s_block"]
                walk.meet(*_opened(row, ""))
        if walk:
            yield walk.result()

    found = pairs.mapInArrow(run, "number long, place long, found long, score long")
    rank = F.row_number().over(Window.partitionBy("number", "place").orderBy(F.desc("score"), "found"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _clustered(anchors: DataFrame) -> DataFrame:
    """Add each anchor's cluster: the nearest of some centres learned from a bounded sample."""
    n = anchors.count()
    sample = anchors.where(F.pmod(F.xxhash64("number"), F.lit(max(1, n // SAMPLED_ANCHORS))) == 0).limit(SAMPLED_ANCHORS).select("parts").toArrow()
    points = _directions(_grid(sample.column("parts").combine_chunks()))
    centres = points[:max(1, min(len(points), n // CLUSTER_MEMBERS))]
    for _ in range(5 if len(centres) > 1 else 0):
        near = np.argmax(points @ centres.T, axis=1)
        centres = _directions(np.stack([points[near == c].sum(axis=0) if (near == c).any() else centres[c] for c in range(len(centres))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid = _grid(batch.column("parts"))
            dims = min(grid.shape[1], centres.shape[1])
            near = np.argmax(grid[:, :dims] @ centres[:, :dims].T, axis=1) if len(centres) else np.zeros(len(grid), dtype=np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near)], [*batch.schema.names, "cluster"])

    return anchors.mapInArrow(run, "number long, id long, label long, parts array<double>, cluster long")


def hard_negatives(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   scale: float = 256.0) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor and positive.

    Both tables have vec_id, embedding and a whole-number label. An anchor's positives are the ``positives``
    vectors of its label with the highest inner product. For each, the ``negatives`` highest of another label are returned whose
    score is ``low`` to ``high`` percent of the positive's. Components count as floor(scale * x), so scores are exact
    integers; ties go to the smaller vec_id, and a vector with the anchor's own id is neither. If fewer fit, there
    are fewer rows. Rows whose id, label or vector is null, or whose vector holds null or non-finite components, take no part;
    a shorter vector counts as ending in zeros. Repeated rows are found, and asked, each. Other
    columns are ignored, and empty tables give an empty table."""
    count = vectors.count()
    held = _valid(vectors, scale).withColumn("cluster", F.lit(0)).repartition(max(1, math.ceil(count / BLOCK_VECTORS)))
    held = stored(_blocks(held, BLOCK_VECTORS), "vector-blocks")
    asked = stored(_clustered(_valid(anchors, scale).select(F.monotonically_increasing_id().alias("number"), "id", "label", "parts")), "anchors")

    seekers = asked.select("cluster", "number", F.lit(0).alias("place"), "id", "label", F.lit(_LEAST).alias("low"), F.lit(_MOST).alias("high"), "parts")
    near = stored(_best(seekers, held, positives, True), "positives")
    # Only a positive score has scores below it that are at least half of it; zero has zero.
    s = F.col("score")
    seekers = asked.join(near.where("score >= 0"), "number").select(
        "cluster", "number", F.col("rank").alias("place"), "id", "label",
        F.ceil(s * low / 100).alias("low"), F.floor(s * high / 100).alias("high"), "parts")
    found = _best(seekers, held, negatives, False).select("number", F.col("place").alias("at"), F.col("rank").alias("r"), F.col("found").alias("negative_id"), F.col("score").alias("negative_score"))
    named = near.join(asked.select("number", "id"), "number")
    return found.join(named, (found["number"] == named["number"]) & (F.col("at") == named["rank"])).select(
        F.col("id").alias("anchor_id"), F.col("found").alias("positive_id"), F.col("r").alias("rank"), "negative_id", F.col("score").alias("positive_score"), "negative_score")
