"""Token counts of byte-level BPE vocabularies, merged as arrays.

A text is cut into words the way the vocabulary's tokenizer cuts it. The distinct words of a batch are
held as one ragged array of symbols, and in every round each word applies its lowest-rank pair, all words at
once; the symbols that survive are the word's tokens. A worker remembers the size of the words it has seen.
"""

from __future__ import annotations

import heapq
import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stockweave.llm.text import Texts, map_batches, slices

# What a character is to the word pattern; a special token of the vocabulary stands apart.
SPACE, LETTER, DIGIT, SIGN, SPECIAL, _UNKNOWN = range(6)
# Letters that stay with an apostrophe before them.
ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")
# Words of more symbols are merged rank by rank, so that their time stays near linear in their length.
LONG_WORD = 512
# Words a worker remembers, 12 bytes each; beyond it the store starts anew (results don't change).
MOST_WORDS = 3_000_000
_NO_PAIR = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it is visible."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b if b in visible else 256 + hidden.index(b)) for b in range(256)]


def _every_second(chained: np.ndarray) -> np.ndarray:
    """Of pairs that overlap the pair before them, as in a repeated letter, only every second one merges."""
    place = np.arange(len(chained))
    return (place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 0


class MergeTable:
    """Pairs of symbols with their rank and what they become."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.byte_ids = np.array([vocabulary[c] for c in byte_letters()], dtype=np.int64)
        self.width = max(vocabulary.values()) + 1
        keys = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in merges] or [-1], dtype=np.int64)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.made = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; pairs that never merge have the highest number."""
        wanted = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.order[at], _NO_PAIR)

    def survivors(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """How many symbols each word keeps; ``symbols`` holds the words, of ``sizes``, one after another."""
        left, word = sizes.copy(), np.repeat(np.arange(len(sizes)), sizes)
        for w in np.flatnonzero(sizes > LONG_WORD):
            left[w] = self._survivors_of_long(symbols[word == w])
        short = (sizes <= LONG_WORD)[word]
        symbols, word = symbols[short], word[short]
        rank = np.full(len(symbols), _NO_PAIR)
        pair = np.flatnonzero(word[1:] == word[:-1])
        rank[pair] = self.ranks(symbols[pair], symbols[pair + 1])
        while len(symbols):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            size, low = np.diff(np.r_[first, len(word)]), np.minimum.reduceat(rank, first)
            done = low == _NO_PAIR
            if done.any():
                left[word[first[done]]] = size[done]
                keep = np.repeat(~done, size)
                symbols, word, rank, size, low = symbols[keep], word[keep], rank[keep], size[~done], low[~done]
            hit = np.flatnonzero(rank == np.repeat(low, size))
            hit = hit[_every_second(np.r_[False, np.diff(hit) == 1][:len(hit)])]
            symbols[hit] = self.made[rank[hit]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[hit + 1] = False
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            hit = hit - np.arange(len(hit))
            near = np.r_[hit, hit[hit > 0] - 1]
            rank[near] = _NO_PAIR
            near = near[near + 1 < len(symbols)]
            near = near[word[near] == word[near + 1]]
            rank[near] = self.ranks(symbols[near], symbols[near + 1])
        return left

    def _survivors_of_long(self, symbols: np.ndarray) -> int:
        """The same for one long word, as a linked list: the places of each rank wait and merge together."""
        end = left = len(symbols)
        after, before, rank = np.arange(1, end + 1), np.arange(-1, end - 1), np.full(end, _NO_PAIR)
        waiting: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []
        changed = np.arange(end)
        while True:
            rank[changed] = _NO_PAIR
            changed = changed[after[changed] < end]
            rank[changed] = self.ranks(symbols[changed], symbols[after[changed]])
            changed = changed[rank[changed] < _NO_PAIR]
            changed = changed[np.argsort(rank[changed], kind="stable")]
            for places in np.split(changed, np.flatnonzero(np.diff(rank[changed])) + 1) if len(changed) else ():
                r = int(rank[places[0]])
                if r not in waiting:
                    heapq.heappush(queue, r)
                waiting.setdefault(r, []).append(places)
            if not queue:
                return left
            r = heapq.heappop(queue)
            at = np.unique(np.concatenate(waiting.pop(r)))
            at = at[rank[at] == r]
            at = at[_every_second(np.r_[False, after[at[:-1]] == at[1:]][:len(at)])]
            gone = after[at]
            symbols[at], rank[gone] = self.made[r], _NO_PAIR
            after[at] = after[gone]
            inner = after[at] < end
            before[after[at][inner]] = at[inner]
            left -= len(at)
            changed = np.unique(np.r_[at, before[at][before[at] >= 0]])


class TokenCounter:
    """Counts the tokens of slices of documents for one tokenizer file."""

    _open: dict[str, TokenCounter] = {}

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        spec = json.loads(tokenizer.to_str())
        model, cut, added = spec["model"], spec["pre_tokenizer"] or {}, spec["added_tokens"]
        if (model["type"], cut.get("type"), spec["normalizer"]) != ("BPE", "ByteLevel", None) or cut["add_prefix_space"] or not cut["use_regex"]:
            raise ValueError(f"{path} is no plain byte-level BPE vocabulary")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError(f"{path} has special tokens that take part of the text around them")
        self.splitter = tokenizer.pre_tokenizer
        self.table = MergeTable(model["vocab"], [tuple(m) for m in model["merges"]])
        names = sorted((t["content"].encode() for t in added), key=len, reverse=True)
        self.special = re.compile(b"|".join(map(re.escape, names))) if names else None
        self.kinds = np.full(0x110000, _UNKNOWN, dtype=np.uint8)
        self.clear()

    @classmethod
    def of(cls, path: str) -> TokenCounter:
        """The worker's counter for a tokenizer file, kept between tasks."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def clear(self) -> None:
        self.keys, self.sizes = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int32)

    def _kinds(self, letters: np.ndarray) -> np.ndarray:
        """What each character is. The tokenizer's own splitter tells when a character is first met, so
        that both follow the same edition of Unicode."""
        kinds = self.kinds[letters]
        if (kinds == _UNKNOWN).any():
            for c in np.unique(letters[kinds == _UNKNOWN]).tolist():
                def joined(text: str) -> bool:
                    return len(self.splitter.pre_tokenize_str(text)) == 1
                c = chr(c)
                self.kinds[ord(c)] = LETTER if joined("a" + c) else DIGIT if joined("1" + c) else SIGN if joined("!" + c) else SPACE
            kinds = self.kinds[letters]
        return kinds

    def words(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(starts, ends, whether special) of the tokenizer's words, as byte positions."""
        data, raw = texts.data, texts.data.tobytes()
        at = np.flatnonzero((data & 0xC0) != 0x80)
        letters = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
        kinds, edge = self._kinds(letters), np.zeros(len(letters) + 1, dtype=bool)
        edge[np.searchsorted(at, texts.bounds)] = True
        if self.special and self.special.search(raw):
            for d in range(len(texts)):
                first = int(texts.bounds[d])
                for found in self.special.finditer(raw, first, int(texts.bounds[d + 1])):
                    a, b = np.searchsorted(at, found.span())
                    kinds[a:b], edge[[a, b]] = SPECIAL, True
        edge = edge[:-1]
        if not len(letters):
            return at, at, edge
        fresh = edge.copy()  # the first character of a run of one kind
        fresh[1:] |= kinds[1:] != kinds[:-1]
        last = np.r_[fresh[1:], True]
        goes_on = np.r_[~edge[1:], False]  # the next character stands in the same stretch of text
        # The last white space before a word is cut from the rest; a plain space stays with the word.
        start = fresh | (last & goes_on & (kinds == SPACE))
        held = np.r_[False, (letters[:-1] == 32) & goes_on[:-1]] & (kinds != SPACE)
        start &= ~held
        # An apostrophe that starts a word takes one of ENDINGS along, and what follows starts anew.
        for i in np.flatnonzero((letters == ord("'")) & start & last & goes_on).tolist():
            tail = letters[i + 1:i + 3].astype(np.uint32).tobytes().decode("utf-32-le")
            size = next((len(e) for e in ENDINGS if tail.startswith(e) and not edge[i + 1:i + 1 + len(e)].any()), 0)
            if size:
                start[i + 1] = False
                if i + 1 + size < len(start):
                    start[i + 1 + size] |= kinds[i + 1 + size] == LETTER
        begin = np.flatnonzero(start)
        starts = at[begin]
        return starts, np.r_[starts[1:], len(data)], kinds[begin] == SPECIAL

    def count(self, texts: Texts) -> np.ndarray:
        """The number of tokens of each document."""
        starts, ends, special = self.words(texts)
        hashes = texts.hashes(starts, ends)
        keys, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        found = np.searchsorted(self.keys, keys)
        known = found < len(self.keys)
        known[known] = self.keys[found[known]] == keys[known]
        sizes = np.ones(len(keys), dtype=np.int64)
        sizes[known] = self.sizes[found[known]]
        new = np.flatnonzero(~known & ~special[first])
        if len(new):
            a, length = starts[first[new]], ends[first[new]] - starts[first[new]]
            after = np.cumsum(length)
            flat = texts.data[np.arange(int(after[-1])) + np.repeat(a - (after - length), length)]
            sizes[new] = self.table.survivors(self.table.byte_ids[flat], length)
            if len(self.keys) + len(new) > MOST_WORDS:
                self.clear()
            into = np.searchsorted(self.keys, keys[new])
            self.keys, self.sizes = np.insert(self.keys, into, keys[new]), np.insert(self.sizes, into, sizes[new])
        total = np.r_[0, np.cumsum(np.where(special, 1, sizes[back]))]
        return np.diff(total[np.searchsorted(starts, texts.bounds)])


def count_tokens(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every whole text, one row per row of ``docs``.

    ``tokenizer`` is the path, on every machine, of a byte-level BPE vocabulary of the tokenizers library.
    The number of tokens is what that library gives without added special tokens; a special token's string
    inside a text is one token. ``over_limit`` tells texts of more than ``limit`` tokens. A null or empty text
    has none. Repeated rows and null ids count like any other row, other columns are ignored, and an empty
    table gives an empty table. A text of any length is counted whole."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        counter, size, count = TokenCounter.of(tokenizer), [], []
        for _, _, texts in slices(batch.column("text")):
            size.append(np.diff(texts.bounds))
            count.append(counter.count(texts))
        size, count = np.concatenate(size), np.concatenate(count)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(size), pa.array(count), pa.array(count > limit)],
                                          ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return map_batches(docs.select("doc_id", "text"), "doc_id long, n_bytes long, n_tokens long, over_limit boolean", work)
