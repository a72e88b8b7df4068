"""Near-duplicate documents by SuperMinHash signatures, banding, verification and components.

A document's set is its distinct word shingles. Each element draws, for step 0, 1, 2, ..., a random
value and the next slot of a random permutation of the signature's slots; a slot keeps the least
"step + value" it sees. The ranks an element gives the slots are thus correlated (each rank occurs
once), which lowers the estimate's variance against plain MinHash, and a document stops as soon as
no later step can lower any slot: long documents need one or two steps.

Signatures are cut into bands; documents that agree on a band are candidates. Candidates are
compared on their full sets, so no false link survives. In a large group of edited copies most
candidates are nearly, but not quite, similar enough; they are told apart by what each changed
against a document they all resemble (see ``differences``), not by comparing them in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockweave.llm.components import components
from stockweave.llm.text import DOC_BITS, HASH_BITS, LOWER_ASCII, Texts, map_batches, mix, slices, stored

# 40 bands of 5 slots: a pair at similarity 0.8 shares no band once in eight million times.
BANDS, ROWS = 40, 5
SLOTS = BANDS * ROWS
# 64-bit words of a parity sketch (see ``differences``).
SKETCH_WORDS = 8
_STEP = np.uint64(0xD1B54A32D192ED03)
_WORD_BASE = 0xA24BAED4963EE407
_VALUE_BITS = 24


def shingle_sets(texts: Texts, width: int) -> np.ndarray:
    """Sorted distinct keys (document number, then 54 bits of hash) of all word shingles.

    Words are runs of bytes other than space and tab to carriage return, A-Z in lower case. A
    document of fewer than ``width`` words has its whole sequence as one shingle."""
    starts, ends, doc = texts.words()
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    words, n = texts.hashes(starts, ends, LOWER_ASCII), len(starts)
    first = np.searchsorted(doc, np.arange(len(texts) + 1))
    left = first[doc + 1] - np.arange(n)  # words from here to the document's end
    total = np.zeros(n, dtype=np.uint64)
    for k in range(min(width, n)):
        reaches = left[:n - k] > k
        total[:n - k] += np.where(reaches, words[k:] * np.uint64(pow(_WORD_BASE, k, 2**64)), np.uint64(0))
    keep = (left >= width) | (np.arange(n) == first[doc])
    keys = (doc[keep].astype(np.uint64) << HASH_BITS) | (mix(total[keep]) >> np.uint64(DOC_BITS))
    keys.sort()
    return keys[np.r_[True, keys[1:] != keys[:-1]]]


def signatures(keys: np.ndarray, docs: int) -> np.ndarray:
    """SuperMinHash signatures, one row of SLOTS values per document, of keys as ``shingle_sets`` gives."""
    signature = np.full((docs, SLOTS), 0xFFFFFFFF, dtype=np.uint32)
    flat = signature.reshape(-1)
    doc = (keys >> HASH_BITS).astype(np.int64)
    state = mix(keys & np.uint64((1 << int(HASH_BITS)) - 1))
    order = None
    for step in range(SLOTS):
        state = mix(state + _STEP)
        value = np.uint32(step << _VALUE_BITS) | (state & np.uint64((1 << _VALUE_BITS) - 1)).astype(np.uint32)
        pick = step + ((state >> np.uint64(32)) * np.uint64(SLOTS - step) >> np.uint64(32)).astype(np.int64)
        if step == 0:
            slot = pick
        else:
            row = np.arange(len(order))
            slot = order[row, pick].astype(np.int64)
            order[row, pick] = order[row, step]
        np.minimum.at(flat, doc * SLOTS + slot, value)
        going = signature.max(axis=1) >= np.uint32((step + 1) << _VALUE_BITS) if step + 1 < SLOTS else np.zeros(docs, bool)
        live = going[doc]
        if not live.any():
            break
        doc, state = doc[live], state[live]
        if step == 0:
            order = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(doc), 1))
            row, pick = np.arange(len(doc)), pick[live]
            order[row, pick] = 0
        elif not live.all():
            order = order[live]
    return signature


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band and document."""
    parts = signature.reshape(len(signature), BANDS, ROWS).astype(np.uint64)
    total = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64) * _STEP, parts.shape[:2]).copy()
    for k in range(ROWS):
        total = mix(total + parts[:, :, k] * np.uint64(2 * k + 3))
    return total.view(np.int64)


def signed_documents(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, print_1, print_2, bands) of every document, from (doc_id, text).

    The two prints identify the set: documents with equal sets have equal prints."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, prints, bands = [], [], []
        for _, _, texts in slices(batch.column("text")):
            keys, n = shingle_sets(texts, width), len(texts)
            bounds = np.searchsorted(keys, np.arange(n + 1, dtype=np.uint64) << HASH_BITS) if n < 1 << DOC_BITS else \
                np.r_[np.searchsorted(keys, np.arange(n, dtype=np.uint64) << HASH_BITS), len(keys)]
            sizes.append(np.diff(bounds))
            items = keys & np.uint64((1 << int(HASH_BITS)) - 1)
            sums = [np.r_[np.uint64(0), np.cumsum(mix(items + np.uint64(seed)))] for seed in (1, 2)]
            prints.append(np.stack([s[bounds[1:]] - s[bounds[:-1]] for s in sums]).view(np.int64))
            bands.append(band_keys(signatures(keys, n)))
        sizes, prints, bands = np.concatenate(sizes), np.concatenate(prints, axis=1), np.concatenate(bands)
        offsets = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), pa.array(prints[0]), pa.array(prints[1]),
             pa.ListArray.from_arrays(offsets, pa.array(bands.reshape(-1)))],
            ["doc_id", "n_shingles", "print_1", "print_2", "bands"])

    return map_batches(docs.select("doc_id", "text"),
                       "doc_id long, n_shingles long, print_1 long, print_2 long, bands array<long>", work)


def with_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """(a, b, text_a, text_b) of pairs of document ids."""
    text = docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    return pairs.join(text, "a").join(text.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")


def paired_sets(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows of a batch as (number of rows, shingle keys of text_a, shingle keys of text_b).

    Keys of both sides number the rows of the run alike, from 0."""
    for first, end, left in slices(batch.column("text_a")):
        keys = shingle_sets(left, width)
        for at, to, right in slices(batch.column("text_b").slice(first, end - first)):
            mine = keys[np.searchsorted(keys, np.uint64(at) << HASH_BITS):]
            if to < 1 << DOC_BITS:
                mine = mine[:np.searchsorted(mine, np.uint64(to) << HASH_BITS)]
            yield to - at, mine - (np.uint64(at) << HASH_BITS), shingle_sets(right, width)


def per_row(keys: np.ndarray, rows: int) -> np.ndarray:
    return np.bincount((keys >> HASH_BITS).astype(np.int64), minlength=rows)


def verified(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of document ids whose full shingle sets are at least ``percent`` % similar."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        keep = []
        for rows, mine, other in paired_sets(batch, width):
            a, b, both = (per_row(k, rows) for k in (mine, other, np.intersect1d(mine, other, assume_unique=True)))
            keep.append(100 * both >= percent * (a + b - both))
        return batch.select(["a", "b"]).filter(pa.array(np.concatenate(keep)))

    return map_batches(with_texts(pairs, docs), "a long, b long", work)


def differences(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """How document a differs from the reference b: (a, b, linked, size, weight, sketch, items).

    ``items`` are shingles that only one of the two has, those of a first, in an order that all
    documents with this reference share; ``size`` is their number. Let q = (100 - percent) / (100 + percent).
    Sets X and Y are similar enough if and only if at most q (|X| + |Y|) shingles tell them apart, and
    then their differences from any reference share at least (dX - q |X| + dY - q |Y|) / 2 items. ``weight`` is
    a document's part of that sum, times 100 + percent. The bound is above 0 unless both are ``linked`` to the
    reference. Items so late that no partner could share enough from there on are left out. A bit of ``sketch``
    says whether an odd number of all differing shingles falls on it, so X and Y differ in at least as many
    shingles as their sketches differ in bits."""
    whole, rest = 100 + percent, 100 - percent

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = []
        for rows, mine, other in paired_sets(batch, width):
            items = np.setxor1d(mine, other, assume_unique=True)
            own = np.isin(items, mine, assume_unique=True)
            items = items[np.lexsort((items, ~own, items >> HASH_BITS))]
            n, reference, size = per_row(mine, rows), per_row(other, rows), per_row(items, rows)
            linked, weight = whole * size <= rest * (n + reference), whole * size - rest * n
            # The least that a partner must share: it has at most 100 / percent times as many shingles, and
            # a linked document's partner is not linked.
            least = np.where(linked, size * percent / whole, (weight - rest * n * 100 / percent) / (2 * whole))
            keep = size - np.maximum(np.ceil(least - 1e-9), 1).astype(np.int64) + 1
            keep = np.clip(keep, 0, size)
            row = (items >> HASH_BITS).astype(np.int64)
            place = np.arange(len(items)) - (np.cumsum(size) - size)[row]
            items = (items & np.uint64((1 << int(HASH_BITS)) - 1)).view(np.int64)
            bits = 64 * SKETCH_WORDS
            sketch = np.packbits(np.bincount(row * bits + items % bits, minlength=rows * bits) & 1).view(np.int64)
            parts.append((linked, size, weight, keep, sketch, items[place < keep[row]]))
        linked, size, weight, keep, sketch, items = (np.concatenate(x) for x in zip(*parts))
        sketches = pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1, dtype=np.int32) * SKETCH_WORDS), pa.array(sketch))
        lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(keep)].astype(np.int32)), pa.array(items))
        return pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), pa.array(linked), pa.array(size), pa.array(weight), sketches, lists],
            ["a", "b", "linked", "size", "weight", "sketch", "items"])

    return map_batches(with_texts(pairs, docs),
                       "a long, b long, linked boolean, size long, weight long, sketch array<long>, items array<long>", work)


def alike_differences(changed: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of documents whose differences from one reference can share enough for a link.

    The sketches of a pair must also allow it: they never differ in more bits than a link's sets do in shingles."""
    whole = 100 + percent
    items = changed.select("a", "b", "linked", "size", "weight", "sketch", "group", F.posexplode("items").alias("place", "item")).select(
        "b", "item", "a", "linked", "weight", "group", (F.col("size") - F.col("place")).alias("rest"),
        (whole * F.col("size") - F.col("weight")).alias("room"), *(F.col("sketch")[k].alias(f"bits_{k}") for k in range(SKETCH_WORDS)))
    items = stored(items, "differences")
    one = items.where("not linked").drop("linked")
    one = one.select("b", "item", *(F.col(c).alias("x" if c == "a" else f"{c}_x") for c in one.columns[2:]))
    apart = " + ".join(f"bit_count(bits_{k} ^ bits_{k}_x)" for k in range(SKETCH_WORDS))
    return items.join(one, ["b", "item"]).where(
        f"group <> group_x and {2 * whole} * least(rest, rest_x) >= weight + weight_x and {whole} * ({apart}) <= room + room_x").select(
        F.least("a", "x").alias("a"), F.greatest("a", "x").alias("b")).distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group near copies: (doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Two documents are linked when their sets of ``width``-word shingles have a Jaccard similarity of
    ``percent`` % or more; ``component_id`` is the smallest doc_id reachable over links, and ``kept``
    marks that document. A null, empty or all-blank text has an empty set and no links. Rows that
    repeat a doc_id are returned each; a null doc_id stays a row without links. Other columns of
    ``docs`` are ignored. An empty table gives an empty table.

    Documents with equal sets are collapsed by aggregation first. Every document is then compared
    with one centre, the bucket mate that shares most bands with others, and where a bucket still holds
    several components, with that bucket's own centre. Buckets that are still mixed then get a reference,
    mostly one for a whole group of copies, and only documents that differ from it alike are compared. So
    large groups cost a few comparisons per member, yet no candidate pair that can be a link is left out.
    """
    docs = docs.select("doc_id", "text")
    signed = stored(signed_documents(docs, width), "signatures")
    classes = signed.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "print_1", "print_2").agg(
        F.min("doc_id").alias("rep"), F.min_by("bands", "doc_id").alias("bands"))
    # Counts that are joined back to their rows are written first: a join of two stored tables can split
    # a hot key among tasks, one on top of an aggregation cannot.
    classes = stored(classes, "signatures")
    bands = classes.select("rep", F.col("n_shingles").alias("n"), F.explode("bands").alias("band"))
    buckets = stored(bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "buckets")
    members = bands.join(buckets, "band")
    # A document that shares its bands with most others is close to what a group has in common.
    shared = stored(members.groupBy("rep").agg(F.sum("size").alias("shared")), "buckets")
    members = stored(members.join(shared, "rep"), "candidates")
    centre = F.max(F.struct("shared", "rep", "n")).alias("c")
    centres = stored(members.groupBy("band").agg(centre).select("band", "c"), "buckets")

    alike = f"100 * least(n, centre_n) >= {percent} * greatest(n, centre_n)"
    pair = [F.least("rep", "centre").alias("a"), F.greatest("rep", "centre").alias("b")]
    first = stored(members.join(centres, "band").groupBy("rep", "n").agg(F.max("c").alias("c")).select(
        "rep", "n", F.col("c.rep").alias("centre"), F.col("c.n").alias("centre_n")), "buckets")
    tested = stored(first.where(f"rep <> centre and {alike}").select(*pair).distinct(), "tested")
    found = stored(verified(tested, docs, width, percent), "near-links")

    def mixed(groups: DataFrame) -> DataFrame:
        """Members of buckets that lie in several components: what is left to compare."""
        known = members.join(groups, members.rep == groups.node, "left").select(
            "band", "rep", "n", F.coalesce("component", "rep").alias("group"))
        several = known.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
        return stored(known.join(stored(several.select("band"), "buckets"), "band", "left_semi"), "candidates")

    left = mixed(components(found))
    own = left.join(centres.select("band", F.col("c.rep").alias("rep")), ["band", "rep"]).select(
        "band", F.col("rep").alias("centre"), F.col("n").alias("centre_n"), F.col("group").alias("centre_group"))
    pairs = left.join(own, "band").where(f"group <> centre_group and {alike}").select(*pair).distinct()
    pairs = stored(pairs.join(tested, ["a", "b"], "left_anti"), "tested")
    found, tested = found.union(stored(verified(pairs, docs, width, percent), "near-links")), tested.union(pairs)

    # Buckets of two are settled. The reference of a larger one is the best centre of its own centre.
    left = mixed(components(found))
    reference = centres.select("band", F.col("c.rep").alias("rep")).join(first.select("rep", "centre"), "rep").select("band", "centre")
    changed = left.join(reference, "band").where("rep <> centre").select(F.col("rep").alias("a"), F.col("centre").alias("b"), "group").distinct()
    changed = stored(changed, "references")
    changed = stored(differences(changed, docs, width, percent).join(changed, ["a", "b"]), "differences")
    pairs = stored(alike_differences(changed, percent).join(tested, ["a", "b"], "left_anti"), "tested")
    links = stored(verified(pairs, docs, width, percent), "near-links")
    groups = components(found.union(changed.where("linked").select("a", "b")).union(links))
    groups = groups.withColumnRenamed("node", "rep")
    named = classes.select("n_shingles", "print_1", "print_2", "rep").join(groups, "rep", "left").select(
        "n_shingles", "print_1", "print_2", F.coalesce("component", "rep").alias("component_id"))
    return signed.drop("bands").join(named, ["n_shingles", "print_1", "print_2"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
