"""Token ids of whole texts, with each distinct chunk of text encoded once per worker.

For tokenizers that drop white space and never join a letter to punctuation after it, a text's ids
are the ids of its chunks in order. A worker keeps the ids of the chunks it has seen in sorted hash
arrays, so that a common word costs a binary search instead of a tokenizer run.
"""

from __future__ import annotations

import json
import os
import unicodedata

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

from stockweave.llm.text import LOWER_ASCII, Texts

_BYTES = np.arange(256)
_ALNUM = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
# Punctuation that ends a chunk when a letter or digit stands before it. "|" is left out: it stands
# inside the control tokens of public vocabularies, such as <|endoftext|>.
_STOP = (_BYTES > 32) & (_BYTES < 127) & ~_ALNUM & (_BYTES != ord("|"))
_LATIN = (_BYTES >= 0x80) & (_BYTES < 0xC0) & (_BYTES != 0x97) & (_BYTES != 0xB7)  # after 0xC3: letters

# Chunks kept per worker, about 30 bytes each; beyond it the store starts anew (results don't change).
MOST_CHUNKS = 1_500_000


class ChunkEncoder:
    """Encodes slices of documents with one tokenizer file."""

    _open: dict[str, ChunkEncoder] = {}

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        steps = (spec["normalizer"] or {}).get("normalizers", [spec["normalizer"] or {}])
        # A word of letters only can go to the merge table directly if all that happens before is
        # lower-casing and spelling out its bytes.
        self.direct = {"NFC", "Lowercase"} <= {x.get("type") for x in steps}
        self.bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.clear()

    @classmethod
    def of(cls, path: str) -> ChunkEncoder:
        """The worker's encoder for a tokenizer file, kept between tasks."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def clear(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.at = np.zeros(0, dtype=np.int64)
        self.size = np.zeros(0, dtype=np.int32)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _ids(self, chunks: list[str]) -> list[list[int]]:
        """The ids of each chunk."""
        made, rest = [[]] * len(chunks), []
        for i, chunk in enumerate(chunks):
            word = (chunk if chunk.isascii() else unicodedata.normalize("NFC", chunk)).lower()
            if self.direct and word.isalpha() and "\u03a3" not in chunk:
                if not word.isascii():
                    word = self.bytes.pre_tokenize_str(word)[0][0]
                made[i] = [t.id for t in self.tokenizer.model.tokenize(word)]
            else:
                rest.append(i)
        for i, e in zip(rest, self.tokenizer.encode_batch_fast([chunks[i] for i in rest], add_special_tokens=False)):
            made[i] = e.ids
        return made

    def _learn(self, keys: np.ndarray, chunks: list[str]) -> None:
        made = self._ids(chunks)
        size = np.fromiter(map(len, made), dtype=np.int32, count=len(made))
        at = len(self.ids) + np.cumsum(size, dtype=np.int64) - size
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in made for i in ids), dtype=np.uint32, count=int(size.sum()))])
        into = np.searchsorted(self.keys, keys)
        self.keys, self.at, self.size = (np.insert(old, into, new) for old, new in
                                         ((self.keys, keys), (self.at, at), (self.size, size)))

    def _chunks(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and document of every chunk: words, cut where punctuation follows a letter."""
        starts, ends, doc = texts.words()
        data = texts.data
        letter = _ALNUM[data]
        letter[1:] |= (data[:-1] == 0xC3) & _LATIN[data[1:]]
        cut = np.flatnonzero(letter[:-1] & _STOP[data[1:]]) + 1
        cut = cut[~np.isin(cut, starts, assume_unique=True)]
        if len(cut):
            into = np.searchsorted(starts, cut)
            starts, ends, doc = np.insert(starts, into, cut), np.insert(ends, into - 1, cut), np.insert(doc, into, doc[into - 1])
        return starts, ends, doc

    def encode(self, texts: Texts, closing: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All documents' ids in order and each document's bounds; ``closing`` ends every document."""
        starts, ends, doc = self._chunks(texts)
        hashes = texts.hashes(starts, ends, LOWER_ASCII if self.direct else None)
        bars = np.r_[0, np.cumsum(texts.data == ord("|"))]
        if self.direct and bars[-1]:  # control tokens keep their case
            odd = np.flatnonzero(bars[ends] > bars[starts])
            hashes[odd] = texts.hashes(starts[odd], ends[odd]) ^ np.uint64(1)
        found = np.searchsorted(self.keys, hashes)
        known = np.zeros(len(hashes), dtype=bool)
        inside = found < len(self.keys)
        known[inside] = self.keys[found[inside]] == hashes[inside]
        if not known.all():
            pick = np.flatnonzero(~known)
            keys, first = np.unique(hashes[pick], return_index=True)
            if len(self.keys) + len(keys) > MOST_CHUNKS:
                self.clear()
                pick, found = np.arange(len(hashes)), np.zeros(len(hashes), dtype=np.int64)
                keys, first = np.unique(hashes, return_index=True)
            pick, whole = pick[first], texts.data.tobytes()
            self._learn(keys, [whole[a:b].decode("utf-8", "replace") for a, b in zip(starts[pick].tolist(), ends[pick].tolist())])
            found = found + np.searchsorted(keys, hashes)
        size, at = self.size[found].astype(np.int64), self.at[found]
        after = np.cumsum(size)
        ids = self.ids[np.arange(int(size.sum())) + np.repeat(at - (after - size), size)]
        bounds = np.r_[0, after][np.searchsorted(doc, np.arange(len(texts) + 1))]
        if closing is not None:
            ids = np.insert(ids, bounds[1:], np.uint32(closing))
            bounds = bounds + np.arange(len(bounds))
        return ids, bounds
