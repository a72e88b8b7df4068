"""Toxic passages: maximum-scoring segments of token log-odds, judged by extreme-value statistics.

Labelled documents give every token the log-odds of standing in toxic rather than clean text, under a
Dirichlet prior drawn from all of them, less a margin for chance. Tokens without evidence cost a little,
so a passage is a segment whose sum stands out. One linear scan finds the best segment from every low
point of the running sum, and the scan is repeated on what follows each. How often clean text of a
document's length shows such a sum follows an extreme-value law; it calibrates the document's score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockweave.llm.text import LOWER_ASCII, Texts, labelled_sample, map_batches, slices

# Rows learned from at most (about); they are drawn by a hash of their id.
MOST_LABELLED = 50_000
PRIOR_DOCS = 500.0  # weight of the prior, in documents
CHANCE = 2.5  # standard errors taken off the log-odds
COST = 0.1  # of a token without evidence
_ALL = 0  # stands for "any document" among the token hashes


@dataclass
class Lexicon:
    tokens: np.ndarray  # sorted hashes
    scores: np.ndarray
    decay: float  # of the extreme-value law: sums fall off by exp(-decay * sum)
    odds: float  # toxic to clean documents


def learn(labelled: DataFrame) -> Lexicon:
    """Token scores from a bounded set of (text, label)."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        label = batch.column("label").to_numpy() > 0.5
        for first, end, texts in slices(batch.column("text")):
            starts, ends, doc = texts.tokens()
            pairs = np.unique(np.stack([texts.hashes(starts, ends, LOWER_ASCII), doc.astype(np.uint64)]), axis=1) if len(doc) else np.zeros((2, 0), np.uint64)
            found.append((np.r_[pairs[0], np.full(end - first, _ALL, np.uint64)],
                          label[first:end][np.r_[pairs[1].astype(np.int64), np.arange(end - first)]]))
        token, toxic = (np.concatenate(x) for x in zip(*found))
        token, place = np.unique(token, return_inverse=True)
        count = np.bincount(place)
        bad = np.bincount(place, toxic).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(bad), pa.array(count - bad)], ["token", "bad", "good"])

    counts = map_batches(labelled, "token long, bad long, good long", work).groupBy("token").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    # One row tells the sums over all tokens; then only tokens that speak for toxic text are kept. Each
    # needs several labelled documents of its own, so their number is bounded by the sample.
    counts = counts.persist()
    total = counts.agg(F.max(F.when(F.col("token") == _ALL, F.col("bad"))).alias("bad"), F.max(F.when(F.col("token") == _ALL, F.col("good"))).alias("good"),
                       F.sum(F.when(F.col("token") != _ALL, F.col("good"))).alias("tokens")).first()
    bad_docs, good_docs, tokens = total["bad"] or 0, total["good"] or 0, total["tokens"] or 1
    prior = PRIOR_DOCS * (F.col("bad") + F.col("good")) / max(1, bad_docs + good_docs)
    bad, good = F.col("bad") + prior, F.col("good") + prior
    odds = F.log(bad / (bad_docs + PRIOR_DOCS - F.col("bad"))) - F.log(good / (good_docs + PRIOR_DOCS - F.col("good")))
    score = odds - CHANCE * F.sqrt(1 / bad + 1 / good)
    rows = counts.where(f"token <> {_ALL}").select("token", score.alias("score"), good.alias("good")).where("score > 0").toArrow()
    counts.unpersist()
    token, value, usual = rows["token"].to_numpy().view(np.uint64), rows["score"].to_numpy(), rows["good"].to_numpy()
    order = np.argsort(token)
    # The decay solves "mean of exp(decay * score) = 1" over clean text.
    share, low, high = usual / (tokens + usual.sum()), 1e-6, 50.0
    for _ in range(60):
        decay = (low + high) / 2
        mean = (share * np.exp(np.minimum(decay * value, 600))).sum() + (1 - share.sum()) * math.exp(-decay * COST)
        low, high = (decay, high) if mean < 1 else (low, decay)
    return Lexicon(token[order], value[order], low, (bad_docs + 0.5) / (good_docs + 0.5))


def segments(score: np.ndarray, part: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first token, last token, sum) of every segment of scores whose sum exceeds ``least`` of its part.

    ``part`` numbers the sequences (rising); no segment crosses two of them."""
    found, token = [], np.arange(len(score))
    while len(token):
        after = np.cumsum(score)
        gap = 2 * np.abs(score).sum() + 1
        number = np.cumsum(np.r_[False, part[1:] != part[:-1]])
        after -= number * gap
        low = np.minimum.accumulate(after - score)
        opens = np.r_[True, low[1:] < low[:-1]]
        run = np.cumsum(opens) - 1
        first, height = np.flatnonzero(opens), after - low
        top = np.maximum.reduceat(height, first)
        at_top = np.flatnonzero(height == top[run])
        at_top = at_top[np.r_[True, run[at_top][1:] != run[at_top][:-1]]]
        good = top > least[part[first]]
        found.append((token[first[good]], token[at_top[good]], top[good]))
        # What follows the best segment of a run may hold another.
        again = good[run] & (np.arange(len(token)) > at_top[run])
        part_next = run[again]
        token, score, least = token[again], score[again], least[part[first]]
        part = part_next
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    first, last, total = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(first)
    return first[order], last[order], total[order]


def judge(texts: Texts, known: Lexicon) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Each document's score, and its toxic passages: (document, first byte, end, sum)."""
    starts, ends, doc = texts.tokens()
    evidence, none = np.zeros(len(texts)), np.zeros(0, dtype=np.int64)
    passages = (none, none, none, np.zeros(0))
    length = np.maximum(1, np.bincount(doc, minlength=len(texts)))
    if len(known.tokens) and len(doc):
        token = texts.hashes(starts, ends, LOWER_ASCII)
        at = np.minimum(np.searchsorted(known.tokens, token), len(known.tokens) - 1)
        hit = known.tokens[at] == token
        if hit.any():
            some = np.flatnonzero(np.bincount(doc[hit], minlength=len(texts))[doc] > 0)
            score = np.where(hit[some], known.scores[at[some]], -COST)
            # Significant: clean text of this length shows it less than once in ten documents.
            least = np.log(10 * length) / known.decay
            first, last, total = segments(score, doc[some], least)
            first, last = some[first], some[last]
            passages = (doc[first], starts[first], ends[last], total)
            evidence = np.bincount(doc[first], known.decay * total - np.log(length[doc[first]]), minlength=len(texts))
    return 1 / (1 + np.exp(-np.clip(evidence, 0, 500)) / known.odds), passages


def toxicity(docs: DataFrame, learn_from: DataFrame, labels: DataFrame, label: str = "toxic") -> DataFrame:
    """``row`` (all columns of ``docs``), score and passages of every document, from its whole text alone.

    score is the probability that the document is toxic; passages lists every significant toxic passage
    in order, as struct(start, length, sum) with byte positions in the UTF-8 text. Learns from documents
    of ``learn_from`` that ``labels`` (doc_id, ``label``) covers, about MOST_LABELLED at most. Null and
    empty texts have no passages and the score of clean text. Repeated rows and null ids are scored each;
    an empty table gives an empty table."""
    known = learn(labelled_sample(learn_from, labels, label, MOST_LABELLED))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("sum", pa.float64())]))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores, found = [], [[] for _ in range(batch.num_rows)]
        for first, _, texts in slices(batch.column("row").field("text")):
            score, passages = judge(texts, known)
            scores.append(score)
            for doc, start, end, total in zip(*(x.tolist() for x in passages)):
                found[first + doc].append({"start": start - int(texts.bounds[doc]), "length": end - start, "sum": total})
        return pa.RecordBatch.from_arrays([batch.column("row"), pa.array(np.concatenate(scores)), pa.array(found, kind)],
                                          ["row", "score", "passages"])

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    return map_batches(rows, f"row {rows.schema['row'].dataType.simpleString()}, score double, passages array<struct<start:long,length:long,sum:double>>", work)
