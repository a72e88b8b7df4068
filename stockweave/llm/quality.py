"""Quality scores: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

A text is cut into words and runs of other signs; single tokens and pairs are hashed into a fixed number
of weights. A token that repeats the one before it is read as a mark of repetition, so that repetition
counts whatever the word is. Training keeps per-weight learning rates and drives useless weights to zero;
scoring is a sparse dot product per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockweave.llm.text import LOWER_ASCII, Texts, labelled_sample, map_batches, mix, slices

WEIGHT_BITS = 18
WEIGHTS = 1 << WEIGHT_BITS
# Rows learned from at most (about); they are drawn by a hash of their id.
MOST_LABELLED = 20_000
SHARDS, EPOCHS, BATCH = 4, 4, 32

_REPEATS = np.uint64(0x5851F42D4C957F2D)


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, weight number and value of every feature; the values of a document have length 1."""
    starts, ends, doc = texts.tokens()
    word = texts.hashes(starts, ends, LOWER_ASCII)
    if not len(word):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.float32)
    same = np.r_[False, (word[1:] == word[:-1]) & (doc[1:] == doc[:-1])]
    word = np.where(same, _REPEATS, word)
    pair = mix(word[1:] + np.uint64(3) * word[:-1])[doc[1:] == doc[:-1]]
    key = np.concatenate([doc.astype(np.uint64) << np.uint64(WEIGHT_BITS) | word >> np.uint64(64 - WEIGHT_BITS),
                          doc[1:][doc[1:] == doc[:-1]].astype(np.uint64) << np.uint64(WEIGHT_BITS) | pair >> np.uint64(64 - WEIGHT_BITS)])
    key.sort()
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    value = 1 + np.log(np.diff(np.r_[first, len(key)]))
    doc = (key[first] >> np.uint64(WEIGHT_BITS)).astype(np.int64)
    norm = np.sqrt(np.bincount(doc, value * value, minlength=len(texts)))
    return doc, (key[first] & np.uint64(WEIGHTS - 1)).astype(np.int64), (value / norm[doc]).astype(np.float32)


class Leader:
    """Follow-the-regularised-leader state; the last weight is the bias."""

    def __init__(self, rate: float = 2.0, damp: float = 1.0, sparse: float = 0.02, ridge: float = 0.01):
        self.rate, self.damp, self.sparse, self.ridge = rate, damp, sparse, ridge
        self.z, self.n = np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        return np.where(np.abs(z) <= self.sparse, 0.0, (np.sign(z) * self.sparse - z) /
                        ((self.damp + np.sqrt(self.n[at])) / self.rate + self.ridge))

    def learn(self, doc: np.ndarray, feature: np.ndarray, value: np.ndarray, label: np.ndarray) -> None:
        """One step on a few documents (numbered from 0)."""
        feature, value = np.r_[feature, np.full(len(label), WEIGHTS)], np.r_[value, np.ones(len(label))]
        doc = np.r_[doc, np.arange(len(label))]
        at, place = np.unique(feature, return_inverse=True)
        w = self.weights(at)
        p = 1 / (1 + np.exp(-np.bincount(doc, value * w[place], minlength=len(label))))
        slope = np.bincount(place, value * (p - label)[doc])
        more = self.n[at] + slope * slope
        self.z[at] += slope - (np.sqrt(more) - np.sqrt(self.n[at])) / self.rate * w
        self.n[at] = more


def fit(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> np.ndarray:
    """Weights learned from some texts, several times over in a random order."""
    parts = []
    for first, _, some in slices(texts):
        doc, feature, value = features(some)
        cut = np.searchsorted(doc, np.arange(len(some) + 1))
        parts += [(feature[a:b], value[a:b]) for a, b in zip(cut[:-1], cut[1:])]
    leader, random = Leader(), np.random.default_rng(seed)
    for _ in range(EPOCHS):
        order = random.permutation(len(parts))
        for at in range(0, len(order), BATCH):
            some = order[at:at + BATCH]
            leader.learn(np.repeat(np.arange(len(some)), [len(parts[i][0]) for i in some]), np.concatenate([parts[i][0] for i in some]),
                         np.concatenate([parts[i][1] for i in some]), labels[some])
    return leader.weights()


def score(texts: Texts, weights: np.ndarray) -> np.ndarray:
    doc, feature, value = features(texts)
    return 1 / (1 + np.exp(-weights[-1] - np.bincount(doc, value * weights[feature], minlength=len(texts))))


def train(labelled: DataFrame) -> np.ndarray:
    """Weights from a bounded set of (text, label): shards learn apart and are averaged."""

    def run(rows: pa.Table) -> pa.Table:
        made = fit(rows["text"], rows["label"].to_numpy()).astype(np.float32)
        return pa.table({"weights": pa.array([made.tobytes()]), "n": pa.array([rows.num_rows])})

    # Shards are groups, not partitions: their number, and so what reaches the driver, is the same on any cluster.
    shard = F.pmod(F.xxhash64("text"), F.lit(SHARDS)).alias("shard")
    made = labelled.select("text", "label", shard).groupBy("shard").applyInArrow(run, "weights binary, n long").collect()
    if not made:
        return np.zeros(WEIGHTS + 1, dtype=np.float32)
    return np.average([np.frombuffer(r["weights"], dtype=np.float32) for r in made], axis=0, weights=[r["n"] for r in made]).astype(np.float32)


def quality_scores(docs: DataFrame, learn_from: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """(doc_id, score) of every document: how likely its label is 1, from its whole text alone.

    Learns from documents of ``learn_from`` that ``labels`` (doc_id, ``label``) covers, about MOST_LABELLED
    at most. Null and empty texts get the score of a text without words. Without any labelled row all
    scores are 0.5. Repeated rows and null ids are scored each; other columns are ignored; an empty table
    gives an empty table."""
    weights = train(labelled_sample(learn_from, labels, label, MOST_LABELLED))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = np.concatenate([score(texts, weights) for _, _, texts in slices(batch.column("text"))])
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores.astype(np.float64))], ["doc_id", "score"])

    return map_batches(docs.select("doc_id", "text"), "doc_id long, score double", work)
