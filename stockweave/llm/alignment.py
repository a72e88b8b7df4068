"""Align the tokens of two vocabularies over the same text.

Both tokenizers cut a text's bytes. Where both have a token that ends at the same byte, the text can be cut
for both at once. The cuts are found by divide and conquer: an end that both share is located near the middle
of an interval by bisection, then both halves are searched; an interval without a shared end is a group,
the smallest stretch whose tokens stand for each other. All texts of a slice are divided together.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from stockweave.llm.bytebpe import TokenCounter, byte_letters
from stockweave.llm.text import Texts, map_batches, slices, stored

# Distinct words whose ids a worker remembers; beyond it the store starts anew (results don't change).
MOST_WORDS = 1_500_000
_LINKS = "array<struct<a: int, b: int, n: long>>"


class WordIds:
    """Token ids of words, each distinct word encoded once per worker, and whether they spell it out."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], spelled: list[bytes]):
        self.encode, self.spelled = encode, spelled
        self.lengths = np.array([len(x) for x in spelled])
        self.clear()

    def clear(self) -> None:
        self.keys, self.at, self.size = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.exact, self.ids = np.zeros(0, dtype=bool), np.zeros(0, dtype=np.int32)

    def __call__(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids of all words in order, ids per word, whether each word's ids spell it out)."""
        keys, first, back = np.unique(texts.hashes(starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > MOST_WORDS:
            self.clear()
        new = np.flatnonzero(~np.isin(keys, self.keys, assume_unique=True))
        if len(new):
            raw = texts.data.tobytes()
            words = [raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            made = self.encode([w.decode("utf-8") for w in words])
            size = np.fromiter(map(len, made), dtype=np.int64, count=len(made))
            exact = np.array([b"".join([self.spelled[i] for i in ids]) == w for ids, w in zip(made, words)])
            at = len(self.ids) + np.cumsum(size) - size
            self.ids = np.concatenate([self.ids, np.fromiter((i for ids in made for i in ids), dtype=np.int32, count=int(size.sum()))])
            into = np.searchsorted(self.keys, keys[new])
            self.keys, self.at, self.size, self.exact = (
                np.insert(old, into, more) for old, more in ((self.keys, keys[new]), (self.at, at), (self.size, size), (self.exact, exact)))
        found = np.searchsorted(self.keys, keys)[back]
        size, at = self.size[found], self.at[found]
        after = np.cumsum(size)
        return self.ids[np.arange(int(size.sum())) + np.repeat(at - (after - size), size)], size, self.exact[found]


def shared_ends(a_ends: np.ndarray, b_ends: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each A token, the B token that ends at the same byte, or -1, by divide and conquer.

    ``low`` and ``high`` bound the intervals of A tokens to search; ends ascend over all intervals."""
    partner, tried = np.full(len(a_ends), -1), np.zeros(len(low), dtype=np.int64)
    while True:
        open_ = tried < high - low  # else every end of the interval was tried: a group without a cut
        low, high, tried = low[open_], high[open_], tried[open_]
        if not len(low):
            return partner
        # The middle first, then the ends on its two sides, nearest first.
        at = (low + high) // 2 + np.where(tried % 2, -(tried + 1) // 2, tried // 2)
        b = np.searchsorted(b_ends, a_ends[at])
        cut = b_ends[np.minimum(b, len(b_ends) - 1)] == a_ends[at]
        partner[at[cut]] = b[cut]
        low, high, tried = (np.r_[low[~cut], low[cut], at[cut] + 1], np.r_[high[~cut], at[cut], high[cut]],
                            np.r_[tried[~cut] + 1, np.zeros(2 * int(cut.sum()), dtype=np.int64)])


class Aligner:
    """Aligns slices of documents for one pair of tokenizer files."""

    _open: dict[tuple[str, str], Aligner] = {}

    def __init__(self, byte_file: str, piece_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.words = TokenCounter(byte_file)
        self.words.special = None  # the strings of special tokens are plain text here
        tokenizer = Tokenizer.from_file(byte_file)
        tokenizer.encode_special_tokens = True
        letters = {c: b for b, c in enumerate(byte_letters())}
        names = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
        self.a = WordIds(lambda words: [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)],
                         [bytes(letters[c] for c in name) if set(name) <= letters.keys() else name.encode() for name in names])

        pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError(f"{piece_file} has pieces that reach over a space")
        space = [pieces.piece_to_id("▁")]

        def encode(words: list[str]) -> list[list[int]]:
            # The model adds the first space of each word itself, but leaves a lone one out.
            return [ids or space for ids in pieces.encode([w[1:] for w in words], num_threads=1)]

        self.b = WordIds(encode, [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)])
        self.names = [f"{i}{end}" for ends, size in ((",|", len(self.a.spelled)), (",;", len(names))) for i in range(size) for end in ends]

    @classmethod
    def of(cls, *files: str) -> Aligner:
        """The worker's aligner for two tokenizer files, kept between tasks."""
        if files not in cls._open:
            cls._open[files] = cls(*files)
        return cls._open[files]

    def encode(self, texts: Texts) -> tuple[Texts, np.ndarray, np.ndarray]:
        """The texts with a space before each, and their ids in both vocabularies. A text that a
        vocabulary can't spell out is emptied."""
        size = np.diff(texts.bounds)
        spaced = Texts(np.insert(texts.data, texts.bounds[:-1][size > 0], 32), texts.bounds + np.r_[0, np.cumsum(size > 0)])
        starts, ends, _ = self.words.words(spaced)
        a, _, a_exact = self.a(spaced, starts, ends)
        # The pieces of a word hold the spaces before it.
        first = spaced.data == 32
        first[1:] &= ~first[:-1]
        first[spaced.bounds[:-1][size > 0]] = True
        begin = np.flatnonzero(first)
        b, _, b_exact = self.b(spaced, begin, np.r_[begin[1:], len(spaced.data)][:len(begin)])
        wrong = np.r_[starts[~a_exact], begin[~b_exact]]
        if not len(wrong):
            return spaced, a, b
        keep = np.ones(len(texts), dtype=bool)
        keep[np.searchsorted(spaced.bounds, wrong, side="right") - 1] = False
        return self.encode(Texts(texts.data[np.repeat(keep, size)], np.r_[0, np.cumsum(np.where(keep, size, 0))]))

    def align(self, texts: Texts) -> pa.RecordBatch:
        """n_a, n_b, groups and links of each document."""
        spaced, a, b = self.encode(texts)
        a_ends, b_ends = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        a_bounds, b_bounds = (np.searchsorted(ends, spaced.bounds, side="right") for ends in (a_ends, b_ends))
        full = np.flatnonzero(np.diff(a_bounds))
        partner = shared_ends(a_ends, b_ends, a_bounds[full], a_bounds[full + 1] - 1)
        partner[a_bounds[full + 1] - 1] = b_bounds[full + 1] - 1  # both end where the text ends
        a_cut = np.flatnonzero(partner >= 0)
        b_cut = partner[a_cut]
        cut_bounds = np.searchsorted(a_cut, a_bounds)

        # Each group's A tokens, then its B tokens; the last of either has another sign after it.
        a_group, b_group = np.searchsorted(a_cut, np.arange(len(a))), np.searchsorted(b_cut, np.arange(len(b)))
        codes = np.zeros(len(a) + len(b), dtype=np.int64)
        codes[np.arange(len(a)) + np.r_[0, b_cut + 1][a_group]] = 2 * a + (partner >= 0)
        last = np.zeros(len(b), dtype=bool)
        last[b_cut] = True
        codes[np.arange(len(b)) + np.r_[a_cut + 1, 0][b_group]] = 2 * (len(self.a.spelled) + b.astype(np.int64)) + last
        bounds, name = (a_bounds + b_bounds).tolist(), self.names.__getitem__
        groups = ["".join(map(name, codes[x:y].tolist()))[:-1] for x, y in zip(bounds, bounds[1:])]

        # Links of one document that join the same two ids are counted together.
        doc = np.repeat(np.arange(len(texts)), np.diff(cut_bounds))
        width = len(self.a.spelled) * len(self.b.spelled)
        keys, n = np.unique(doc * width + a[a_cut].astype(np.int64) * len(self.b.spelled) + b[b_cut], return_counts=True)
        links = pa.StructArray.from_arrays([pa.array((keys % width // len(self.b.spelled)).astype(np.int32)),
                                            pa.array((keys % len(self.b.spelled)).astype(np.int32)), pa.array(n)], ["a", "b", "n"])
        offsets = pa.array(np.searchsorted(keys, np.arange(len(texts) + 1) * width).astype(np.int32))
        return pa.RecordBatch.from_arrays([pa.array(np.diff(a_bounds)), pa.array(np.diff(b_bounds)), pa.array(np.diff(cut_bounds)),
                                           pa.array(groups, pa.string()), pa.ListArray.from_arrays(offsets, links)],
                                          ["n_a", "n_b", "n_groups", "groups", "links"])


def align(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, groups, links) of every whole text, one row per row of ``docs``.

    The files are a byte-level BPE vocabulary of the tokenizers library (A) and a sentencepiece model whose pieces
    do not reach over a space (B). Both encode a space and the text, without special tokens. ``groups`` lists the
    smallest stretches that both cut out, as ``a1,a2|b1;a3|b2,b3``. Each group ends in one link, an A and a B token
    that end together; ``links`` has how often the document links two ids. Texts that are null, empty or
    not spelled out by both vocabularies have no tokens. Repeated rows and null ids are kept,
    other columns are ignored, and an empty table gives an empty table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in slices(batch.column("text")):
                made = Aligner.of(byte_file, piece_file).align(texts)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, end - first), *made.columns], ["doc_id", *made.schema.names])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, n_a long, n_b long, n_groups long, groups string, links {_LINKS}")


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by n_best and count_sum: how many of a document's links join a B id to the A id
    it is most often linked with in the whole table (ties included), and the sum of the links' counts.

    The count table has a row per pair of ids that were linked. Of two tokens that end together one is the end of the
    other, so the vocabularies alone bound it (each token has fewer ends than bytes), whatever the table's size."""
    aligned = stored(aligned, "aligned")
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("n").alias("n")).toArrow().combine_chunks()
    a, b, n = (counts.column(c).to_numpy().astype(np.int64) for c in ("a", "b", "n"))
    order = np.argsort((a << 32) + b)
    keys, n, b = ((a << 32) + b)[order], n[order], b[order]
    most = np.zeros(int(b.max(initial=0)) + 1, dtype=np.int64)
    np.maximum.at(most, b, n)
    best = n == most[b]
    names = [c for c in aligned.columns if c not in ("links", "n_best", "count_sum")]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        links = batch.column("links")
        flat, bounds = links.flatten(), np.r_[0, np.cumsum(links.value_lengths().fill_null(0).to_numpy())]
        a, b, times = (flat.field(i).to_numpy().astype(np.int64) for i in range(3))
        at = np.searchsorted(keys, (a << 32) + b)
        sums = [np.diff(np.r_[0, np.cumsum(times * x[at])][bounds]) for x in (best, n)]
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *map(pa.array, sums)], [*names, "n_best", "count_sum"])

    added = [T.StructField(c, T.LongType()) for c in ("n_best", "count_sum")]
    return map_batches(aligned, T.StructType([*(aligned.schema[c] for c in names), *added]), work)
