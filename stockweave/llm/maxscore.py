"""Exact top-k search by inner product, with MaxScore pruning on blocks of vectors.

Every dimension is a term; its posting list holds the components of a block's vectors. The range of a
list bounds what the term can add to a query's score. Terms are split so that all non-essential ones
together stay below the k-th best score so far: the essential lists are traversed for every vector,
the others are probed only for vectors that can still reach the top k. Blocks are searched apart and
their best are merged.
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

BLOCK_VECTORS, BLOCK_QUERIES = 8192, 512
_CHUNK = 32  # queries handled at once
_BLOCK = "shard int, at int, n int, dims int, kind string, ids binary, parts binary"


def packed(vectors: DataFrame, scale: float, per_block: int) -> DataFrame:
    """Blocks of vectors with integer components floor(scale * x), in the narrowest integer type."""
    valid = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.where(valid & F.col("vec_id").isNotNull()).select("vec_id", F.col("embedding").cast("array<double>"))
    parts = max(1, math.ceil(vectors.count() / per_block))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        for at, batch in enumerate(batches):
            lists = batch.column("embedding")
            sizes, flat = np.diff(lists.offsets.to_numpy()), np.floor(lists.flatten().to_numpy(zero_copy_only=False) * scale)
            dims = int(sizes.max(initial=0))
            grid = np.zeros((len(sizes), dims))
            grid[np.arange(dims) < sizes[:, None]] = flat
            most = np.abs(grid).max(initial=0)
            kind = next(k for k, top in (("i1", 2**7), ("i2", 2**15), ("i4", 2**31), ("i8", np.inf)) if most < top)
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard, "at": at, "n": len(sizes), "dims": dims, "kind": kind,
                  "ids": batch.column("vec_id").to_numpy().astype(np.int64).tobytes(), "parts": grid.astype(kind).tobytes()}],
                schema=pa.schema([("shard", pa.int32()), ("at", pa.int32()), ("n", pa.int32()), ("dims", pa.int32()),
                                  ("kind", pa.string()), ("ids", pa.binary()), ("parts", pa.binary())]))

    return stored(vectors.repartition(parts).mapInArrow(run, _BLOCK), "vector-blocks")


def _opened(row: dict, side: str) -> tuple[np.ndarray, np.ndarray]:
    parts = np.frombuffer(row[side + "parts"], dtype=row[side + "kind"]).reshape(row[side + "n"], row[side + "dims"])
    return np.frombuffer(row[side + "ids"], dtype=np.int64), parts


def search(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, score) of each query's k best vectors; ties go to the smaller id.

    ``own`` holds the queries' ids: a vector with the same id is no candidate."""
    dims = min(queries.shape[1], vectors.shape[1])  # what one side lacks counts as zero
    queries, vectors = queries[:, :dims], vectors[:, :dims]
    most = float(np.abs(queries.astype(np.float64)).max(initial=0)) * float(np.abs(vectors.astype(np.float64)).max(initial=0)) * max(dims, 1)
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64  # sums stay exact
    # The lists with the widest range first: they tell vectors apart.
    low, high = (f(vectors, axis=0, initial=0).astype(kind) for f in (np.min, np.max))
    order = np.argsort(low - high, kind="stable")
    low, high, lists, queries = low[order], high[order], vectors.T[order].astype(kind), queries[:, order].astype(kind)
    bound = np.maximum(queries * low, queries * high)
    rest = np.concatenate([np.cumsum(bound[:, ::-1], axis=1)[:, ::-1], np.zeros((len(queries), 1), dtype=kind)], axis=1)
    least = np.iinfo(np.int64).min if kind is np.int64 else -np.inf
    found = []
    for first in range(0, len(queries), _CHUNK):
        q, mine, left = queries[first:first + _CHUNK], own[first:first + _CHUNK], rest[first:first + _CHUNK]
        # The k-th best of some vectors is a floor for the k-th best of all.
        head = q @ lists[:, :1024]
        head[mine[:, None] == ids[None, :1024]] = least
        floor = np.partition(head, -k, axis=1)[:, -k] if head.shape[1] > k else np.full(len(q), least)
        split = int((left >= floor[:, None]).sum(axis=1).max(initial=0))  # essential lists come before it
        split = min(split, dims)
        score = q[:, :split] @ lists[:split]
        able = score + left[:, split, None] >= floor[:, None]
        able &= mine[:, None] != ids[None, :]
        a, b = np.nonzero(able)
        if split < dims:
            if len(a) * 4 > able.size:
                score += q[:, split:] @ lists[split:]
                total = score[a, b]
            else:
                total = score[a, b] + np.einsum("ij,ji->i", q[a, split:], lists[split:, b])
        else:
            total = score[a, b]
        keep = total >= floor[a]
        a, b, total = a[keep], b[keep], total[keep]
        by = np.lexsort((ids[b], -total, a))
        a, b, total = a[by], b[by], total[by]
        rank = np.arange(len(a)) - np.searchsorted(a, a)
        found.append((a[rank < k] + first, b[rank < k], total[rank < k].astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 20, scale: float = 64.0) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the highest inner product for every query.

    Both tables have vec_id and embedding. Components count as floor(scale * x), so scores are exact
    integers; ranks start at 1 and ties go to the smaller vec_id. A query finds every vector but those
    with its own id, or all if there are fewer than k. Vectors that are null or hold null or non-finite
    components, and rows without an id, take no part; a shorter vector counts as ending in zeros.
    Repeated rows are found, and asked, each. Other columns are ignored; empty tables give an empty table.

    Queries meet the vectors in blocks: each block of queries goes to every shard of vectors."""
    asked, held = packed(queries, scale, BLOCK_QUERIES), packed(vectors, scale, BLOCK_VECTORS)
    shards = (held.agg(F.max("shard")).first()[0] or 0) + 1
    asked = asked.select(*(F.col(c).alias(f"q_{c}") for c in asked.columns), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                (own, q), (ids, x) = _opened(row, "q_"), _opened(row, "")
                a, b, score = search(q, own, x, ids, k)
                number = a + (row["q_shard"] << 40) + (row["q_at"] << 20)
                yield pa.RecordBatch.from_arrays([pa.array(own[a]), pa.array(number), pa.array(ids[b]), pa.array(score)],
                                                 ["query_id", "number", "vec_id", "score"])

    best = asked.join(held, "shard").mapInArrow(run, "query_id long, number long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id", "number").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
