"""Language identification by interpolated Kneser-Ney character models.

Each language has a model of letters in their context of up to three, from the counts of all letter groups
in all learning texts. Spark works out the probability in every language of every letter group that stands
in any text; workers add them up, a bounded part of that table at a time. A text gets the language with the lowest cross-entropy per character, and is
accepted if that is not above what text of the language itself shows at this length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockweave.llm.text import Texts, map_batches, slices, stored

ORDER = 4
# Probabilities that workers hold at a time; a larger table takes more passes over the texts.
PASS_VALUES = 1 << 24
_SPACE = 32
# Letters above 16 bits share the codes of the private use area, a few neighbours of one script each.
_PRIVATE, _PRIVATE_SIZE, _NEIGHBOURS = 0xE000, 0x1900, 16
_fold = np.zeros(0, dtype=np.uint16)


def folded() -> np.ndarray:
    """Lower-case letter of every 16-bit code point; other signs become a space."""
    global _fold
    if not len(_fold):
        table = np.full(1 << 16, _SPACE, dtype=np.uint16)
        for i in range(1 << 16):
            if chr(i).isalpha():
                low = chr(i).lower()
                table[i] = ord(low) if len(low) == 1 and ord(low) < 1 << 16 else i
        _fold = table
    return _fold


def letters(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """All letter groups of ORDER characters (16 bits each, the last one lowest) and their documents.

    White space and signs between words count as one space; a text starts after a space."""
    data = texts.data
    code = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    starts = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][texts.bounds]
    table = folded()
    char = table[np.minimum(code, 0xFFFF)]
    high = np.flatnonzero(code > 0xFFFF)
    if len(high):
        kinds, back = np.unique(code[high], return_inverse=True)
        shared = [_PRIVATE + ord(c.lower()) // _NEIGHBOURS % _PRIVATE_SIZE if c.isalpha() else _SPACE for c in map(chr, kinds.tolist())]
        char[high] = np.array(shared, dtype=np.uint16)[back]
    doc = np.repeat(np.arange(len(texts)), np.diff(starts))
    first = np.zeros(len(char) + 1, dtype=bool)
    first[starts] = True
    gap = char == _SPACE
    before = np.r_[True, gap[:-1]] if len(gap) else gap
    keep = ~(gap & (before | first[:-1]))
    char, doc = char[keep].astype(np.uint64), doc[keep]
    group, at = char.copy(), np.searchsorted(doc, np.arange(len(texts)))
    place = np.arange(len(char)) - at[doc]
    for back in range(1, ORDER):
        past = np.full(len(char), _SPACE, dtype=np.uint64)
        past[back:] = char[:-back] if len(char) > back else char[:0]
        past[place < back] = _SPACE
        group |= past << np.uint64(16 * back)
    return group, doc


def counted(texts: DataFrame) -> DataFrame:
    """(lang, letters, n): how often every letter group stands in each language, from (text, lang)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            langs = batch.column("lang").to_numpy(zero_copy_only=False)
            for first, end, some in slices(batch.column("text")):
                group, doc = letters(some)
                for lang in set(langs[first:end]):
                    seen, n = np.unique(group[(langs[first:end] == lang)[doc]], return_counts=True)
                    if lang in total:
                        seen, place = np.unique(np.r_[total[lang][0], seen], return_inverse=True)
                        n = np.bincount(place, np.r_[total[lang][1], n]).astype(np.int64)
                    total[lang] = seen, n
        for lang, (seen, n) in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen.view(np.int64)), pa.array(n)], ["lang", "letters", "n"])

    return texts.select("text", "lang").mapInArrow(run, "lang string, letters long, n long").groupBy("lang", "letters").agg(F.sum("n").alias("n"))


def ending(letters: str, size: int) -> Column:
    """The last ``size`` characters of letter groups."""
    return F.col(letters) if size == ORDER else F.col(letters).bitwiseAND(F.lit((1 << 16 * size) - 1))


def probabilities(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, letters, n, p): the probability of each group's last character after the others, in every
    language of ``counts`` (lang, letters, n), and how often the group stands there (null for never)."""
    own = {ORDER: counts}  # shorter groups count their distinct predecessors
    for size in range(ORDER - 1, 0, -1):
        own[size] = own[size + 1].groupBy("lang", ending("letters", size).alias("letters")).agg(F.count("*").alias("n"))
    signs, langs = own[1].select("letters").distinct().count() + 1, F.broadcast(counts.select("lang").distinct())
    made = None
    for size in range(1, ORDER + 1):
        once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
        discount = own[size].groupBy("lang").agg(F.least(F.lit(0.95), F.greatest(F.lit(0.05), once / F.greatest(F.lit(1), once + 2 * twice))).alias("less"))
        context = F.shiftrightunsigned("letters", 16).alias("context")
        contexts = own[size].groupBy("lang", context).agg(F.sum("n").alias("total"), F.count("*").alias("kinds")).join(F.broadcast(discount), "lang")
        rows = groups.select(ending("letters", size).alias("letters")).distinct().crossJoin(langs).join(own[size], ["lang", "letters"], "left")
        rows = rows.select("*", context, ending("letters", size - 1).alias("shorter") if size > 1 else F.lit(0).alias("shorter"))
        rows = rows.join(F.broadcast(contexts) if size == 1 else contexts, ["lang", "context"], "left")
        rows = rows.withColumn("q", F.lit(1 / signs)) if made is None else rows.join(
            made.select("lang", F.col("letters").alias("shorter"), F.col("p").alias("q")), ["lang", "shorter"])
        p = (F.coalesce(F.col("n") - F.col("less"), F.lit(0.0)) + F.col("less") * F.col("kinds") * F.col("q")) / F.col("total")
        made = rows.select("lang", "letters", "n", F.coalesce(p, "q").alias("p"))
    return made


def identify(docs: DataFrame, learn_from: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """(doc_id, lang_pred, score, cross_entropy, accepted) of every document, from its whole text alone.

    Learns from all rows of ``learn_from`` (text, lang) with a language. lang_pred is one of their
    languages, or ``und`` for a text that is null or has no letters (score 0, not accepted), or if nothing
    was learned. score is the probability of that language among those known, cross_entropy is in nats
    per character. accepted is false where the text does not look like any: its cross-entropy is more
    than ``tolerance`` plus four standard errors above that of the language's own text. Repeated rows and
    null ids are kept; other columns are ignored; an empty table gives an empty table."""
    docs = docs.select("doc_id", "text", F.array().cast("array<double>").alias("logs"))
    counts = stored(counted(learn_from.where("lang is not null and text is not null")), "letters")
    seen = counted(docs.select("text", F.lit("").alias("lang"))).select("letters")
    groups = stored(seen.union(counts.select("letters")).distinct(), "letters")
    made = stored(probabilities(counts, groups), "letters")
    cost = -F.log("p")
    usual = made.where("n > 0").groupBy("lang").agg((F.sum(F.col("n") * cost) / F.sum("n")).alias("mean"), (F.sum(F.col("n") * cost * cost) / F.sum("n")).alias("square")).orderBy("lang").collect()
    langs, mean = [r["lang"] for r in usual], np.array([r["mean"] for r in usual])
    spread = np.sqrt(np.maximum(0, np.array([r["square"] for r in usual]) - mean**2))
    table = made.groupBy("letters").agg(F.transform(F.array_sort(F.collect_list(F.struct("lang", F.log("p").cast("float").alias("log")))), lambda x: x["log"]).alias("logs"))
    passes = max(1, -(-made.count() // PASS_VALUES))

    def summed(batch: pa.RecordBatch, known: np.ndarray, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of every text in each language, as far as known by now, and its length."""
        total, size = [], []
        for _, _, texts in slices(batch.column("text")):
            group, doc = letters(texts)
            some = np.zeros((len(texts), max(1, len(langs))))
            size.append(np.bincount(doc, minlength=len(texts)))
            if len(known):
                at = np.minimum(np.searchsorted(known, group), len(known) - 1)
                here = known[at] == group
                at, doc = at[here], doc[here]
                if len(doc):
                    first = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
                    some[doc[first]] = np.add.reduceat(logs[at], first, axis=0, dtype=np.float64)
            total.append(some)
        total, before = np.concatenate(total), batch.column("logs").flatten().to_numpy()
        return total + before.reshape(total.shape) if len(before) else total, np.concatenate(size)

    def judged(batch: pa.RecordBatch, known: np.ndarray, logs: np.ndarray) -> pa.RecordBatch:
        total, size = summed(batch, known, logs)
        best, length = total.argmax(axis=1), np.maximum(1, size)
        # Neighbouring characters tell much the same; half of the evidence counts.
        score = 1 / np.exp((total - total.max(axis=1, keepdims=True)) / 2).sum(axis=1)
        cost, real = -total.max(axis=1) / length, (size > 0) & bool(langs)
        most = mean[best] + tolerance + 4 * spread[best] / np.sqrt(length) if langs else np.zeros(len(best))
        names = np.array([*langs, "und"], dtype=object)[np.where(real, best, len(langs))]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(real, score, 0.0)), pa.array(np.where(real, cost, 0.0)), pa.array(real & (cost <= most))],
            ["doc_id", "lang_pred", "score", "cross_entropy", "accepted"])

    def added(batch: pa.RecordBatch, known: np.ndarray, logs: np.ndarray) -> pa.RecordBatch:
        total, _ = summed(batch, known, logs)
        ends = pa.array(np.arange(len(total) + 1) * total.shape[1], pa.int32())
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), pa.ListArray.from_arrays(ends, pa.array(total.ravel()))], ["doc_id", "text", "logs"])

    for turn in range(passes):
        part = table.where(F.pmod(F.xxhash64("letters"), F.lit(passes)) == turn).toArrow()
        known = part["letters"].to_numpy().view(np.uint64)
        order = np.argsort(known)
        known, logs = known[order], part["logs"].combine_chunks().flatten().to_numpy().reshape(len(known), -1)[order] if len(known) else None
        if turn < passes - 1:
            docs = stored(map_batches(docs, docs.schema, partial(added, known=known, logs=logs)), "letters")
    return map_batches(docs, "doc_id long, lang_pred string, score double, cross_entropy double, accepted boolean", partial(judged, known=known, logs=logs))
