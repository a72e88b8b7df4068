"""Vectorised text helpers for Arrow batches: byte buffers, words and 64-bit word hashes.

Tasks receive text as Arrow batches. Everything here works on a whole slice of documents at once
with numpy, on the UTF-8 bytes of the texts, so no Python code runs per word or per character.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockweave.session import new_output_dir

# Bytes of text handled at a time: small enough that the 8-byte arrays over them stay in cache.
SLICE_BYTES = 1 << 19
# Documents in a slice: their number fits the top bits of a 64-bit key (see DOC_BITS).
DOC_BITS = 10
SLICE_DOCS = 1 << DOC_BITS
HASH_BITS = np.uint64(64 - DOC_BITS)

_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
# 0 white space, 1 letters and digits, 2 other signs.
BYTE_KIND = np.full(256, 2, dtype=np.uint8)
BYTE_KIND[[9, 10, 11, 12, 13, 32]] = 0
BYTE_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32
# Independent least hashes that texts must agree on to count as near copies.
SKETCH_HASHES = 3


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection), so that any of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for n positions at least."""
    have = _powers.get("size", 0)
    if have < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
        _powers["size"] = size
    return _powers["up"], _powers["down"]


class Texts:
    """The texts of some documents as one byte array, with each document's bounds."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def doc(self, i: int) -> np.ndarray:
        return self.data[self.bounds[i]:self.bounds[i + 1]]

    def words(self, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and document of every run of non-separator bytes, none crossing documents."""
        inside = ~separators[self.data]
        if not len(inside):
            none = np.zeros(0, dtype=np.int64)
            return none, none, none
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = self.bounds[1:-1]
        edges = edges[(edges > 0) & (edges < len(inside))]
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        return starts, ends, np.searchsorted(self.bounds, starts, side="right") - 1

    def tokens(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and document of every word and every run of other signs."""
        kind = BYTE_KIND[self.data]
        edge = np.ones(len(kind) + 1, dtype=bool)
        edge[1:-1] = kind[1:] != kind[:-1]
        edge[self.bounds] = True
        at = np.flatnonzero(edge)
        starts, ends = at[:-1], at[1:]
        real = kind[starts] > 0
        starts, ends = starts[real], ends[real]
        return starts, ends, np.searchsorted(self.bounds, starts, side="right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of the bytes of each span; ``fold`` maps bytes first (to lower case, say)."""
        up, down = _power_tables(len(self.data) + 1)
        codes = _BYTE_CODES if fold is None else _BYTE_CODES[fold]
        total = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(codes[self.data] * up[:len(self.data)], out=total[1:])
        return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def slices(column: pa.Array | pa.ChunkedArray, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a text column into runs of rows of bounded size: (first row, end row, texts).

    A longer single document makes a slice of its own. A null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    kind = np.int64 if column.type in (pa.large_string(), pa.large_binary()) else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(bounds, bounds[first] + most_bytes, side="right")) - 1
        end = min(max(end, first + 1), first + SLICE_DOCS, len(column))
        yield first, end, Texts(data[bounds[first]:bounds[end]], bounds[first:end + 1] - bounds[first])
        first = end


def map_batches(df: DataFrame, schema: T.StructType | str, work: Callable[[pa.RecordBatch], pa.RecordBatch | None]) -> DataFrame:
    """Apply ``work`` to every Arrow batch of ``df``; a batch may give no rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (made := work(batch)) is not None:
                yield made

    return df.mapInArrow(run, schema)


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write an intermediate table to a new folder in the shared checkpoint folder and read it back.

    It cuts the lineage: a lost executor costs its running tasks, not the steps before."""
    spark: SparkSession = df.sparkSession
    path = new_output_dir(spark, kind)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(text, label) of about ``most`` labelled documents at most, drawn by a hash of their id.

    Only the drawn ids are sent to the documents, so their number bounds what is broadcast. A document
    with several labels has the highest; rows without id or label do not count. Of near copies with one
    label few are left, so that a much-copied text does not pass its chance words off as a pattern."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
    share = min(1.0, most / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # Rows that repeat an id are one document.
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").groupBy("doc_id").agg(
        F.coalesce(F.min("text"), F.lit("")).alias("text"), F.first("label").alias("label"))

    def sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
        least = []
        for _, _, texts in slices(batch.column("text")):
            starts, ends, doc = texts.words()
            word, low = texts.hashes(starts, ends, LOWER_ASCII), np.zeros(len(texts), dtype=np.uint64)
            if len(word):
                first = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
                pair = mix(word + np.uint64(3) * np.r_[word[1:], word[:1]])
                sketch = np.zeros(len(first), dtype=np.uint64)
                for k in range(SKETCH_HASHES):
                    sketch = mix(sketch + np.minimum.reduceat(mix(pair + np.uint64(k * _BASE % 2**64)), first))
                low[doc[first]] = sketch
            least.append(low)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(least).view(np.int64)), batch.column("text"), batch.column("label")],
                                          ["sketch", "text", "label"])

    # Near copies mostly agree on the least hashes of their word pairs; texts that share a line or two do not.
    return map_batches(rows, "sketch long, text string, label double", sketch).groupBy("sketch", "label").agg(
        F.min("text").alias("text")).select("text", "label")
