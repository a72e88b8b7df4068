"""Pack documents into fixed-size token sequences by minimum bin slack.

Every sequence is filled with the fullest feasible combination of the pieces still waiting. Since
only lengths matter, the search runs on the table of piece lengths (one row per length, at most the
sequence size), however many documents there are: a bitset subset-sum over the available lengths
finds the combination, which is then used as often as the counts allow. Spark tokenizes the
documents, counts and numbers the pieces of each length, and gives every piece its place.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockweave.llm.text import map_batches, slices, stored
from stockweave.llm.tokens import ChunkEncoder


def fullest(counts: dict[int, int], room: int) -> list[tuple[int, int]]:
    """The (length, number) combination that fills ``room`` best, from bounded counts of lengths."""
    reach, states, limit = 1, [], (2 << room) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, part = min(counts[length], room // length), 1
        while left > 0:
            take = min(part, left)
            states.append((length, take, reach))
            reach |= reach << length * take & limit
            left, part = left - take, part * 2
            if reach >> room:
                break
        if reach >> room:
            break
    at, used = reach.bit_length() - 1, {}
    for length, take, before in reversed(states):
        if not before >> at & 1:
            at -= length * take
            used[length] = used.get(length, 0) + take
    return sorted(used.items(), reverse=True)


def plan(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, end rank, first sequence, per sequence, offset).

    Each sequence starts from the longest waiting piece; the rest of it is filled as well as the
    waiting lengths allow."""
    counts, taken, rows, sequence = dict(counts), {}, [], 0
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        chosen = dict(fullest({k: v for k, v in counts.items() if v}, size - longest))
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(counts[k] // n for k, n in chosen.items()), 0
        for length, n in sorted(chosen.items(), reverse=True):
            first = taken.get(length, 0)
            taken[length] = first + n * times
            rows.append((length, first, first + n * times, sequence, n, offset))
            offset += n * length
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        sequence += times
    return rows


def pieces(docs: DataFrame, tokenizer: str, size: int, closing: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): every document's ids, cut only where longer than ``size``."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder, out = ChunkEncoder.of(tokenizer), []
        for first, _, texts in slices(batch.column("text")):
            ids, bounds = encoder.encode(texts, closing)
            n = -(-np.diff(bounds) // size)
            doc = np.repeat(np.arange(len(texts)), n)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
            start = piece * size
            length = np.minimum(np.diff(bounds)[doc] - start, size)
            raw, at = memoryview(ids.astype("<u4", copy=False).view(np.uint8)), (bounds[doc] + start) * 4
            crc = np.fromiter((zlib.crc32(raw[a:b]) for a, b in zip(at.tolist(), (at + length * 4).tolist())), np.int64, len(doc))
            out.append((first + doc, piece, start, length, crc))
        row, piece, start, length, crc = (np.concatenate(x) for x in zip(*out))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)],
            ["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_batches(docs.select("doc_id", "text"), "doc_id long, piece int, start long, length long, ids_crc32 long", work)


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, closing: int = 0) -> DataFrame:
    """Place all documents' tokens in sequences of at most ``size`` tokens, as few as the method finds.

    Returns per piece doc_id, piece (from 0), start (ids of its document before it), length,
    ids_crc32 (of its ids as little-endian 32-bit numbers), sequence_id and offset (its place there;
    a sequence has no gaps). ``tokenizer`` is the path of a tokenizers file that drops white space;
    ``closing`` is the id that ends every document. A null or empty text is the closing id alone.
    Repeated rows and null ids are packed like any other row; other columns are ignored; an empty
    table gives an empty table."""
    cut = stored(pieces(docs, tokenizer, size, closing), "pieces")
    spark = docs.sparkSession
    # Pieces of one length are numbered in parts, so a very common length is not one task's work.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = cut.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)).cast("int"))
    sizes = stored(key.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-lengths")
    before = sizes.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    rows = plan({r[0]: r[1] for r in sizes.groupBy("length").agg(F.sum("n")).collect()}, size)
    place = np.array(sorted(rows), dtype=np.int64).reshape(-1, 6).T
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = key.withColumn("rank", F.row_number().over(within) - 1).join(before, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank"))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
        row = np.searchsorted((place[0] << 48) + place[1], (length << 48) + rank, side="right") - 1
        at = rank - place[1][row]
        return pa.RecordBatch.from_arrays(
            [*(batch.column(i) for i in range(5)), pa.array(place[3][row] + at // place[4][row]),
             pa.array(place[5][row] + at % place[4][row] * length)],
            ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return map_batches(ranked, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long", work)
