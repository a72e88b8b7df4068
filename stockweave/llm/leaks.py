"""Benchmark items inside documents, exact or edited: CGK embedding, bit sampling and exact edit distance.

From a window's first byte a random walk copies bytes and moves on or stays, as the byte and a fixed table tell. Walks
over two edited copies soon fall into step again, so the edit distance of the copies becomes a Hamming
distance of what was copied. Sampled steps of a walk make a key; several walks, each with its own table, make several keys.
Windows all along an item vote, with each key that a text shares, for the shift at which they stand in the text. A
copy gathers the votes of windows that its edits left in step, wherever its words begin. Places with enough
votes are candidates. A lower bound of the edit distance, bit-parallel over 64 bytes of the item at a time, drops most
chance ones; the exact edit distance decides on the rest.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockweave.llm.text import LOWER_ASCII, Texts, map_batches, slices, stored

# Items that a pass holds at a time, by their bytes; more items take more passes over the documents.
PASS_BYTES = 16 << 20
# Items whose windows vote together, by number and bytes, and bytes of text at a time.
GROUP_ITEMS, GROUP_BYTES, STEP_BYTES = 4096, 1 << 20, 1 << 15
# The longest walk, and of each walk the steps whose bytes make its key.
STEPS = 16
SAMPLES = ((0, 3, 6, 8, 10, 12), (0, 2, 5, 7, 9, 12))
# By walk, step and byte: whether to move on. Of two steps one moves, so that no key dwells on a few bytes.
_MOVES = np.random.default_rng(2).integers(0, 2, (len(SAMPLES), STEPS // 2, 256)).astype(np.int64)
_MOVES = np.stack([_MOVES, 1 - _MOVES], axis=2).reshape(len(SAMPLES), STEPS, 256)
# Share of the votes an item can get that makes a place a candidate. Nine of ten copies at the limit of edits, and nearly all with
# fewer, gather more.
VOTES = 0.07
# An item has a window every so many bytes, shorter items more often; shifts that are counted as one.
STRIDE, SHIFTS = 5, 16
SLOT_BITS = 20
# A vote is one number: an item, a bin of shifts and a window of the item.
ROW_BITS, WINDOW_BITS = 24, 26
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ONE = np.uint64(1)


def keys(data: np.ndarray, first: np.ndarray | None = None) -> np.ndarray:
    """The keys, one row per walk, of the windows at each of the ``first`` bytes (default: all)."""
    padded, first = np.concatenate([data, np.zeros(STEPS, dtype=np.uint8)]), np.arange(len(data)) if first is None else first
    made = np.empty((len(SAMPLES), len(first)), dtype=np.uint64)
    for k, (places, moves) in enumerate(zip(SAMPLES, _MOVES)):
        at, made[k] = first.copy(), k
        for i in range(places[-1] + 1):
            byte = padded.take(at)
            if i in places:
                made[k] <<= np.uint64(8)
                made[k] |= byte
            at += moves[i].take(byte)
    return made


def slots(key: np.ndarray) -> np.ndarray:
    return (key * _ODD >> np.uint64(64 - SLOT_BITS)).view(np.int64)


@dataclass
class Group:
    """Items whose windows vote together."""

    items: np.ndarray
    size: np.ndarray
    bins: np.ndarray  # how many bins of shifts a copy can touch
    need: np.ndarray  # votes that make a candidate
    known: np.ndarray  # by four slots: whether they have keys; small, for the many lookups in vain
    first: np.ndarray  # by slot: its first key
    count: np.ndarray
    key: np.ndarray
    ballot: np.ndarray  # by key: place of its item in the group, and its window in the item
    offset: np.ndarray

    @classmethod
    def of(cls, texts: Texts, most: np.ndarray, items: np.ndarray) -> Group:
        size = np.diff(texts.bounds)[items]
        stride = np.clip(size // 16, 1, STRIDE)
        # Walks that would leave the item tell nothing; most go on about every second step.
        windows = np.maximum(1, (size - STEPS // 2) // stride)
        item = np.repeat(np.arange(len(items)), windows)
        offset = (np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)) * stride[item]
        key = np.concatenate([keys(texts.doc(i), offset[item == k]) for k, i in enumerate(items)], axis=1).ravel()
        slot, item, offset = slots(key), np.tile(item, len(SAMPLES)), np.tile(offset, len(SAMPLES))
        order, count = np.argsort(slot, kind="stable"), np.bincount(slot, minlength=1 << SLOT_BITS)
        ballot = (item << ROW_BITS + WINDOW_BITS) + offset * len(SAMPLES) + np.repeat(np.arange(len(SAMPLES)), windows.sum())
        need = np.maximum(1, (VOTES * len(SAMPLES) * windows).astype(np.int64))
        return cls(items, size, (most[items] + SHIFTS - 1) // SHIFTS + 1, need, count.reshape(-1, 4).any(axis=1), np.cumsum(count) - count, count, key[order], ballot[order], offset[order])

    def places(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(item, first shift, shifts) of every run of shifts at which a text has enough votes."""
        pad, wide = -(-int(self.size.max()) // SHIFTS) * SHIFTS, int(self.bins.max()) * SHIFTS
        found = []
        for begin in range(0, len(data), STEP_BYTES):
            votes = []
            for key in keys(data[begin:begin + STEP_BYTES + pad + wide + STEPS]):
                slot = slots(key)
                hit = np.flatnonzero(self.known.take(slot >> 2))
                slot = slot[hit]
                each = self.count[slot]
                pick = np.repeat(self.first[slot] - np.cumsum(each) + each, each) + np.arange(each.sum())
                hit = np.repeat(hit, each)
                same = self.key[pick] == key[hit]
                pick, hit = pick[same], hit[same]
                votes.append(self.ballot[pick] + ((hit + pad - self.offset[pick]) // SHIFTS << WINDOW_BITS))
            vote = np.sort(np.concatenate(votes))
            place = vote >> WINDOW_BITS
            first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]][:len(vote)])
            item = place[first] >> ROW_BITS
            # The fewest votes that can be enough all lie within the bins that a copy can touch.
            last = first + self.need[item] - 1
            enough = place[np.minimum(last, len(vote) - 1)] < place[first] + self.bins[item]
            first, item = first[enough & (last < len(vote))], item[enough & (last < len(vote))]
            # A window votes once, however often its key stands there.
            size = np.searchsorted(place, place[first] + self.bins[item]) - first
            each = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
            voters = np.unique((np.repeat(np.arange(len(first)), size) << WINDOW_BITS) + (vote[each] & (1 << WINDOW_BITS) - 1))
            enough = np.bincount(voters >> WINDOW_BITS, minlength=len(first)) >= self.need[item]
            item, row = item[enough], place[first[enough]] & (1 << ROW_BITS) - 1
            # Places in a row are looked at together, up to eight.
            at, new = np.arange(len(row)), np.ones(len(row), dtype=bool)
            new[1:] = (np.diff(row) != 1) | (np.diff(item) != 0)
            new |= (at - np.maximum.accumulate(np.where(new, at, 0))) % 8 == 0
            new = np.flatnonzero(new)
            run = np.diff(np.r_[new, len(row)])
            found.append((self.items[item[new]], row[new] * SHIFTS - pad + begin, (self.bins[item[new]] + run - 1) * SHIFTS))
        return tuple(map(np.concatenate, zip(*found)))


@dataclass
class Items:
    ids: np.ndarray
    texts: Texts  # lower case
    most: np.ndarray  # edits that a copy may have
    groups: list[Group]

    @classmethod
    def of(cls, ids: list, texts: list[str], edits: float) -> Items:
        joined = [t.encode().lower() for t in texts]
        data = Texts(np.frombuffer(b"".join(joined), dtype=np.uint8), np.cumsum([0, *map(len, joined)]))
        size = np.diff(data.bounds)
        most = (edits * size).astype(np.int64)
        groups, some = [], []
        for i in np.argsort(size, kind="stable").tolist():
            if some and (len(some) == GROUP_ITEMS or size[some].sum() + size[i] > GROUP_BYTES):
                groups.append(some)
                some = []
            some.append(i)
        return cls(np.array(ids, dtype=object), data, most, [Group.of(data, most, np.array(g)) for g in [*groups, some]])


def may_hold(items: Items, item: np.ndarray, data: np.ndarray, shift: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Places whose text can hold their item: its parts of 64 bytes, each put where it fits best at these
    shifts, need no more edits than allowed in all."""
    texts, size, cost = items.texts, np.diff(items.texts.bounds)[item], np.zeros(len(item), dtype=np.int64)
    before, behind = max(0, -int(shift.min())), max(0, int((shift + shifts + size).max()) + 64 - len(data))
    data, shift = np.pad(data, (before, behind)), shift + before
    left, offset = np.argsort(shifts, kind="stable"), 0
    while (more := left[size[left] > offset]).size:
        for some in np.array_split(more, -(-len(more) // 2048)):
            length = np.minimum(64, size[some] - offset)
            cost[some] += part_edits(texts, texts.bounds[item[some]] + offset, length, data, shift[some] + offset, shifts[some])
        left, offset = left[cost[left] <= items.most[item[left]]], offset + 64
    return left


def part_edits(texts: Texts, first: np.ndarray, length: np.ndarray, data: np.ndarray, at: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Least edit distance of parts of up to 64 bytes to any text at their shifts, bit-parallel (Myers)."""
    # Bit k of same[part, c] tells whether byte k of the part is c.
    same, line = np.zeros((len(first), 256), dtype=np.uint64), np.arange(len(first))
    for k in range(int(length.max())):
        char = texts.data[np.minimum(first + k, len(texts.data) - 1)]
        same[line, char] |= (k < length).astype(np.uint64) << np.uint64(k)
    same, line, top = same.ravel(), line * 256, (length - 1).astype(np.uint64)
    up, down = np.full(len(first), ~np.uint64(0)), np.zeros(len(first), dtype=np.uint64)
    now, best = length.copy(), length.copy()
    for k in range(int((shifts + length).max())):
        equal = same[line + data[np.minimum(at + k, len(data) - 1)]]
        across = (((equal & up) + up) ^ up) | equal
        more, less = down | ~(across | up), up & across
        now += ((more >> top) & _ONE).view(np.int64) - ((less >> top) & _ONE).view(np.int64)
        np.minimum(best, now, out=best)
        more <<= _ONE
        less <<= _ONE
        equal |= down
        up, down = less | ~(equal | more), more & equal
    return best


def distance(texts: Texts, item: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray, anchored: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Least edit distance from each string's item to any part of data[start:end], and where the part ends.

    If ``anchored``, only parts that begin at the start count."""
    width, size = int((end - start).max()), np.diff(texts.bounds)[item]
    kind = np.int16 if width + int(size.max()) < 32_000 else np.int32
    at = start + np.arange(width)[:, None]
    text = np.where(at < end, data[np.minimum(at, len(data) - 1)], -1).astype(np.int16)
    column = np.arange(width + 1, dtype=kind)[:, None]
    cost, last = (np.zeros((width + 1, len(start)), dtype=kind) for _ in range(2))
    if anchored:
        cost += column
    for k in range(int(size.max())):
        char = texts.data[np.minimum(texts.bounds[item] + k, len(texts.data) - 1)].astype(np.int16)
        new = cost + kind(1)
        np.minimum(new[1:], cost[:-1] + (text != char), out=new[1:])
        new -= column
        cost = np.minimum.accumulate(new, axis=0) + column
        done = size == k + 1
        if done.any():
            last[:, done] = cost[:, done]
    best = last.argmin(axis=0)
    return last[best, np.arange(len(start))].astype(np.int64), start + best


def find(texts: Texts, items: Items) -> list[tuple[int, int, int, int, int]]:
    """(document, item, start, length, edit distance) of every item found in a document, once each."""
    data, size, best = LOWER_ASCII[texts.data], np.diff(items.texts.bounds), {}
    backwards = Texts(items.texts.data[::-1], len(items.texts.data) - items.texts.bounds[::-1])
    for group in items.groups if len(data) else ():
        item, shift, shifts = group.places(data)
        # A place can touch several documents; each is judged alone.
        first = np.searchsorted(texts.bounds, np.maximum(shift, 0), side="right") - 1
        docs = np.maximum(0, np.searchsorted(texts.bounds, np.minimum(shift + shifts + size[item], len(data)), side="left") - first)
        doc = np.repeat(first - np.cumsum(docs) + docs, docs) + np.arange(docs.sum())
        item, shift, shifts = (np.repeat(x, docs) for x in (item, shift, shifts))
        start, end = np.maximum(shift, texts.bounds[doc]), np.minimum(shift + shifts + size[item], texts.bounds[doc + 1])
        near = np.flatnonzero(end - start >= np.maximum(1, size[item] - items.most[item]))
        if len(near):
            near = near[may_hold(items, item[near], data, shift[near], shifts[near])]
        for part in np.array_split(near, -(-len(near) // 48)) if len(near) else ():
            cost, finish = distance(items.texts, item[part], data, start[part], end[part])
            for k in np.flatnonzero(cost <= items.most[item[part]]).tolist():
                place, row = (int(doc[part[k]]), int(item[part[k]])), (int(cost[k]), int(finish[k]), int(start[part[k]]))
                best[place] = min(row, best.get(place, row))
    found = []
    for (doc, item), (cost, finish, start) in sorted(best.items()):
        # Backwards from its end, the best part ends where it starts.
        _, back = distance(backwards, np.array([len(size) - 1 - item]), data[::-1], np.array([len(data) - finish]), np.array([len(data) - start]), anchored=True)
        begin = len(data) - int(back[0])
        found.append((doc, item, begin - int(texts.bounds[doc]), finish - begin, cost))
    return found


def leaks(docs: DataFrame, benchmark: DataFrame, edits: float = 0.2) -> DataFrame:
    """``row`` (all columns of ``docs``) and ``leaks`` of every document: the benchmark items it holds.

    An item counts if its edit distance to some part of the whole text is at most ``edits`` times its
    length (in bytes, A-Z in lower case), wherever words begin or end; ``edits`` is below 1. Exact copies and copies with up to
    15 % of edits are found for all practical purposes, copies near the default limit well over nine times in ten, with
    edits spread out or not and with or without spaces; what is found is always within the limit. ``leaks`` is an
    array of struct(item_id, start, length, edits) with the best place of each item. Null and blank items
    are never found, null and empty texts hold none. Repeated rows are judged each; an empty table gives an
    empty table.

    The items are sent to the workers in passes of bounded size, so there may be any number of them; the
    documents are written after each pass but the last, so that its items can be let go."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null and trim(text) <> ''").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / PASS_BYTES))
    kind = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("edits", pa.int64())]))
    marked = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.array().cast(
        "array<struct<item_id:string,start:long,length:long,edits:long>>").alias("leaks"))
    for turn in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn).orderBy("item_id", "text").collect()
        if not rows:
            continue
        held = Items.of([r["item_id"] for r in rows], [r["text"] for r in rows], edits)

        def work(batch: pa.RecordBatch, held: Items = held) -> pa.RecordBatch:
            known = batch.column("leaks").to_pylist()
            for first, _, texts in slices(batch.column("row").field("text")):
                for doc, item, start, length, cost in find(texts, held):
                    known[first + doc].append({"item_id": held.ids[item], "start": start, "length": length, "edits": cost})
            return pa.RecordBatch.from_arrays([batch.column("row"), pa.array(known, kind)], ["row", "leaks"])

        marked = map_batches(marked, marked.schema, work)
        if turn < passes - 1:
            marked = stored(marked, "leaks")
    return marked
