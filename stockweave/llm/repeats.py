"""Repeated byte strings across documents, by suffix arrays over the stretches that can hold them.

Every window of LENGTH bytes has an anchor: its least 64-byte gram, leftmost of equals. Equal windows
have equal anchors, so windows that share an anchor form a stretch of text, and only stretches whose
anchor occurs again can hold a repeat. Stretches that agree as a whole are settled by counting. The rest
are dealt by anchor into shards, where a suffix array (Larsson-Sadakane refinement) puts equal windows
next to each other and common prefixes (Kasai's scan) tell which agree on LENGTH bytes. An anchor with
very many different stretches fills several shards; what each holds is merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockweave.llm.text import Texts, map_batches, slices, stored

GRAM = 64
SHARD_BYTES = 2 << 20
# Different stretches of one anchor in a shard; more are dealt to several and merged.
SHARD_STRETCHES = 512
# A stretch in more texts than this is common: its rows are marked where they lie, not dealt to one task.
COMMON_STRETCH = 10_000
_RUN = pa.struct([("at", pa.int32()), ("n", pa.int32()), ("anchor", pa.int64()), ("whole", pa.int64())])
_COVER = "key1 long, key2 long, start int, end int"


def stretches(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(document, first window, number of windows, anchor, hash of the whole stretch) in order."""
    data, n, span = texts.data, len(texts.data), length - GRAM + 1
    none = np.zeros(0, dtype=np.int64)
    if n < length:
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    at = np.arange(n - GRAM + 1)
    gram = texts.hashes(at, at + GRAM)
    least = (gram >> np.uint64(28) << np.uint64(28)) | at.astype(np.uint64)
    width = 1
    while width * 2 <= span:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    if width < span:
        least = np.minimum(least[:width - span], least[span - width:])
    anchor = (least & np.uint64((1 << 28) - 1)).astype(np.int64)
    size = np.diff(texts.bounds)
    valid = np.repeat(texts.bounds[1:] - length, size)[:len(anchor)] >= np.arange(len(anchor))
    first = valid.copy()
    first[1:] &= ~valid[:-1] | (anchor[1:] != anchor[:-1])
    last = valid.copy()
    last[:-1] &= ~valid[1:] | (anchor[1:] != anchor[:-1])
    # Documents of exactly one window may touch; their anchors differ, as each lies in its own text.
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return (np.searchsorted(texts.bounds, start, side="right") - 1, start, end - start, gram[anchor[start]],
            texts.hashes(start, end + length - 1))


def keyed(docs: DataFrame) -> DataFrame:
    """Add two hashes that stand for the text."""
    return docs.withColumns({"key1": F.xxhash64("text"), "key2": F.xxhash64(F.lit(1), "text")})


def _windows(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, key1, key2, runs) of every text that is long enough."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts, sizes = [], []
        for _, _, texts in slices(batch.column("text")):
            doc, start, n, anchor, whole = stretches(texts, length)
            parts.append((start - texts.bounds[doc], n, anchor.view(np.int64), whole.view(np.int64)))
            sizes.append(np.bincount(doc, minlength=len(texts)))
        at, n, anchor, whole = (np.concatenate(x) for x in zip(*parts))
        runs = pa.StructArray.from_arrays([pa.array(at.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(anchor), pa.array(whole)], fields=list(_RUN))
        return pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "key1", "key2")),
             pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(np.concatenate(sizes))].astype(np.int32)), runs)],
            ["doc_id", "key1", "key2", "runs"])

    return map_batches(docs.where(F.octet_length("text") >= length).select("doc_id", "text", "key1", "key2"),
                       "doc_id long, key1 long, key2 long, runs array<struct<at:int,n:int,anchor:long,whole:long>>", work)


def suffix_array(code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, rank) of all suffixes of small non-negative codes (below 512), by prefix doubling.

    As in Larsson and Sadakane's method, a suffix that is alone in its group is never sorted again."""
    n, depth = len(code), 7
    padded, key = np.r_[code, np.zeros(depth, code.dtype)].astype(np.uint64), np.zeros(n, dtype=np.uint64)
    for k in range(depth):
        key = key << np.uint64(9) | padded[k:n + k]
    order = np.argsort(key)
    key, at, rank = key[order], np.arange(n), np.zeros(n, dtype=np.int64)
    member = order
    while True:
        new = np.r_[True, key[1:] != key[:-1]]
        rank[member] = at[new][np.cumsum(new) - 1]
        tied = ~(new & np.r_[new[1:], True])
        at = at[tied]
        if not len(at):
            return order, rank
        member = order[at]
        after = member + depth
        key = rank[member] << 32 | np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        by = np.argsort(key)
        member, key = member[by], key[by]
        order[at] = member
        depth *= 2


def common_prefixes(code: np.ndarray, order: np.ndarray, rank: np.ndarray, first: np.ndarray, n: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(position, length) of the prefix shared with the suffix before it in order, at most ``most``.

    Covers ``n`` positions from each of ``first``. Kasai's scan: the next position's prefix is at most
    one shorter, so each scan goes over its text once; all scans advance side by side."""
    padded = np.r_[code, np.full(most + 1, 511, code.dtype)]
    lane, have, found = np.arange(len(first)), np.zeros(len(first), dtype=np.int64), []
    for step in range(int(n.max(initial=0))):
        lane = lane[n[lane] > step]
        here = first[lane] + step
        before = np.where(rank[here] > 0, order[rank[here] - 1], len(code))
        length = have[lane]
        going = np.arange(len(lane))
        while len(going):
            going = going[length[going] < most]
            going = going[padded[here[going] + length[going]] == padded[np.minimum(before[going] + length[going], len(padded) - 1)]]
            length[going] += 1
        found.append((here, length))
        have[lane] = np.maximum(length - 1, 0)
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def repeated_windows(parts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which windows of some stretches occur twice among them: (first position, repeated, order rank).

    The first array has each stretch's place in the other two, which hold one entry per byte."""
    size = np.array([len(p) + 1 for p in parts])
    code = np.frombuffer(b"\0".join(parts) + b"\0", dtype=np.uint8).astype(np.uint16) + 1
    first = np.cumsum(size) - size
    code[first + size - 1] = 0
    order, rank = suffix_array(code)
    at, shared = common_prefixes(code, order, rank, first, size - length, length)
    again = np.zeros(len(code), dtype=bool)
    twice = at[shared >= length]
    again[twice] = True
    again[order[rank[twice] - 1]] = True
    return first, again, rank


def _intervals(flag: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.flatnonzero(np.diff(np.r_[False, flag, False].astype(np.int8)))
    return edge[::2], edge[1::2]


def _in_shards(pieces: DataFrame, length: int) -> DataFrame:
    """Covers of the repeats that each shard finds, and the windows of anchors that other shards share.

    ``pieces`` is dealt and sorted by (anchor, part)."""

    def solve(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        rows = list({(r["anchor"], r["whole"]): r for r in rows}.values())
        first, again, rank = repeated_windows([r["bytes"] for r in rows], length)
        covers, shared = [], {}
        for row, at in zip(rows, first.tolist()):
            n = len(row["bytes"]) - length + 1
            flag = again[at:at + n]
            if not row["many"]:
                for a, b in zip(*(x.tolist() for x in _intervals(flag))):
                    covers.append((row["key1"], row["key2"], row["at"] + a, row["at"] + b + length - 1))
            if row["parts"] > 1:
                data = np.frombuffer(row["bytes"], dtype=np.uint8)
                start = np.arange(n)
                shared.setdefault((row["anchor"], row["part"], row["parts"]), []).append(
                    (Texts(data, np.array([0, len(data)])).hashes(start, start + length), start + row["at"],
                     np.full(n, row["key1"]), np.full(n, row["key2"]), flag | row["many"]))
        if covers:
            yield _batch(covers=covers)
        for (anchor, part, parts), some in shared.items():
            hashes, at, key1, key2, settled = (np.concatenate(x) for x in zip(*some))
            bucket = hashes % np.uint64(parts)
            for b in range(parts):
                pick = np.flatnonzero(bucket == b)
                pick = pick[np.argsort(hashes[pick], kind="stable")]
                if len(pick):
                    yield _batch(share=(anchor, b, part, hashes[pick], at[pick], key1[pick], key2[pick], settled[pick]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if size > SHARD_BYTES and (row["anchor"], row["part"]) != (rows[-1]["anchor"], rows[-1]["part"]):
                    yield from solve(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row["bytes"])
        if rows:
            yield from solve(rows)

    return pieces.mapInArrow(run, _COVER + ", anchor long, bucket int, part int, hashes binary, at binary, keys1 binary, keys2 binary, settled binary")


_FOUND = pa.schema([("key1", pa.int64()), ("key2", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("anchor", pa.int64()), ("bucket", pa.int32()),
                    ("part", pa.int32()), *((c, pa.binary()) for c in ("hashes", "at", "keys1", "keys2", "settled"))])


def _batch(covers: list[tuple] = (), share: tuple | None = None) -> pa.RecordBatch:
    if share is None:
        return pa.RecordBatch.from_arrays([*(pa.array(x, f.type) for x, f in zip(zip(*covers), _FOUND)), *(pa.nulls(len(covers), f.type) for f in list(_FOUND)[4:])], schema=_FOUND)
    anchor, bucket, part, *arrays = share
    return pa.RecordBatch.from_pylist([{"anchor": anchor, "bucket": bucket, "part": part, **{c: x.tobytes() for c, x in zip(("hashes", "at", "keys1", "keys2", "settled"), arrays)}}], schema=_FOUND)


def _merge_shards(length: int):
    """Find windows of one anchor that stand in several shards, by binary search in each other's sorted hashes."""

    def merge(table: pa.Table) -> pa.Table:
        rows = [{c: np.frombuffer(row[c], dtype=kind) for c, kind in (("hashes", "u8"), ("at", "i8"), ("keys1", "i8"), ("keys2", "i8"), ("settled", "?"))}
                for row in table.select(["hashes", "at", "keys1", "keys2", "settled"]).to_pylist()]
        covers = [np.zeros((4, 0), dtype=np.int64)]
        whole = np.sort(np.concatenate([np.unique(r["hashes"]) for r in rows]))  # each shard counts once
        for r in rows:
            times = np.searchsorted(whole, r["hashes"], side="right") - np.searchsorted(whole, r["hashes"])
            new = (times > 1) & ~r["settled"]
            covers.append(np.stack([r["keys1"][new], r["keys2"][new], r["at"][new], r["at"][new] + length]))
        key1, key2, start, end = np.concatenate(covers, axis=1)
        return pa.table([pa.array(key1), pa.array(key2), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))], names=["key1", "key2", "start", "end"])

    return merge


def repeat_covers(docs: DataFrame, length: int) -> DataFrame:
    """(key1, key2, covers): the stretches (start, end) of repeated bytes of every text that has any.

    Covers may overlap. ``docs`` has doc_id, text, key1 and key2; each different text has one row."""
    windows = stored(_windows(docs, length), "windows")
    texts = windows.groupBy("key1", "key2").agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"), F.first("runs").alias("runs"))
    runs = stored(texts.select("key1", "key2", "doc_id", "copies", F.inline("runs")), "stretches")
    anchors = runs.groupBy("anchor").agg(F.count("*").alias("times"), F.min("whole").alias("low"), F.max("whole").alias("high")).where("times > 1")
    # Written first: a join of two stored tables can split a hot anchor among tasks.
    anchors = stored(anchors, "anchors")
    again = stored(runs.join(anchors, "anchor"), "stretches")
    cover = [F.col("key1"), F.col("key2"), F.col("at").alias("start"), (F.col("at") + F.col("n") + (length - 1)).alias("end")]
    # A text with copies is repeated from end to end; a stretch whose anchor never stands otherwise, too.
    found = runs.where("copies > 1").select(*cover).union(again.where("low = high and copies = 1").select(*cover))

    mixed = again.where("low < high")
    wholes = mixed.groupBy("anchor", "whole").agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "key1", "key2", "at", "n")).alias("one"))
    wholes = stored(wholes.select("anchor", "whole", "times", (F.col("times") > 1).alias("many"), "one.*"), "stretches")
    is_common = F.col("times") > COMMON_STRETCH
    common = F.broadcast(wholes.where(is_common).select("anchor", "whole"))  # few: each stands for many rows
    several = wholes.where(F.col("many") & ~is_common).select("anchor", "whole")
    found = found.union(mixed.join(common, ["anchor", "whole"]).select(*cover))
    found = found.union(mixed.join(common, ["anchor", "whole"], "left_anti").join(several, ["anchor", "whole"]).select(*cover))
    parts = wholes.groupBy("anchor").agg(F.ceil(F.count("*") / SHARD_STRETCHES).cast("int").alias("parts"))
    parts = stored(parts, "anchors")
    wanted = wholes.join(parts, "anchor").withColumn("part", F.pmod("whole", "parts").cast("int"))
    wanted = wanted.groupBy("key1", "key2", "doc_id").agg(F.collect_list(F.struct("anchor", "whole", "many", "part", "parts", "at", "n")).alias("runs"))
    null = F.lit(-(1 << 62))
    held = docs.select(F.coalesce("doc_id", null).alias("doc_id"), "key1", "key2", "text")
    held = held.join(wanted.withColumn("doc_id", F.coalesce("doc_id", null)), ["doc_id", "key1", "key2"])
    piece = held.select("key1", "key2", F.encode("text", "utf-8").alias("data"), F.inline("runs")).select(
        "anchor", "whole", "many", "part", "parts", "key1", "key2", "at", F.substring("data", F.col("at") + 1, F.col("n") + (length - 1)).alias("bytes"))
    number = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = stored(_in_shards(piece.repartition(number, "anchor", "part").sortWithinPartitions("anchor", "part"), length), "repeats")
    found = found.union(shards.where("start is not null").select("key1", "key2", "start", "end"))
    found = found.union(shards.where("start is null").groupBy("anchor", "bucket").applyInArrow(_merge_shards(length), _COVER))
    return found.groupBy("key1", "key2").agg(F.collect_list(F.struct("start", "end")).alias("covers"))


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Take out every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Returns ``row`` (all columns of ``docs`` but the text), ``kept`` (the remaining bytes of the UTF-8
    text), ``n_bytes`` and ``spans`` (struct(start, length) of each maximal removed run). Strings are
    judged on the input, in the same document or another; overlaps count, and no string crosses
    documents. So every copy of a repeated string goes, the first one too. Null texts count as empty.
    Repeated rows are copies of each other; null ids do no harm; an empty table gives an empty table."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = keyed(docs.select(F.struct(*others).alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text")))
    # Written first, so that the join can split the copies of a text among tasks.
    covers = stored(repeat_covers(rows.select("doc_id", "text", "key1", "key2"), length), "covers")
    marked = rows.join(covers, ["key1", "key2"], "left").select("row", "text", "covers")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept, spans, sizes = [], [], []
        for text, covers in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("covers").to_pylist()):
            merged, left, at = [], [], 0
            for start, end in sorted((c["start"], c["end"]) for c in covers or ()):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                else:
                    merged.append([start, end])
            for start, end in merged:
                left.append(text[at:start])
                at = end
            kept.append(b"".join([*left, text[at:]]) if merged else text)
            spans.append([{"start": a, "length": b - a} for a, b in merged])
            sizes.append(len(text))
        return pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))], ["row", "kept", "n_bytes", "spans"])

    kind = marked.schema["row"].dataType.simpleString()
    return map_batches(marked, f"row {kind}, kept binary, n_bytes long, spans array<struct<start:long,length:long>>", work)
