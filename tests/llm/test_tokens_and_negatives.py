"""Token counts, token alignment and hard negatives against plain versions, on small rows built here (all texts are made up)."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from stockweave.llm import alignment, bytebpe, negatives

PARTS = ["'", "s", "t", "re", "ll", "'s", " ", "  ", "\n", "\t", "1", "23", "!", "<|endoftext|>", "<|endof", "text|>", "<s>", "word", "the", "Ing",
         "é", "漢字", "😀", " ", "²", "_", "\x00"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def texts():
    r = random.Random(3)
    mixed = ["".join(r.choice(PARTS) for _ in range(r.randrange(14))) for _ in range(3000)]
    long = ["a" * 3000, "ab" * 900, "漢字" * 700, "".join(r.choices("etaoinshrdlu", k=20_000)), "one word " * 80_000]
    return [None, "", " ", "a ", "  a", "▁", "a▁b", "same", "same", *long, *mixed]


def rows(spark, texts):
    # Two more columns have names that results use.
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string, links int").repartition(3)


def test_token_counts_are_the_tokenizers(spark, texts, files):
    tokenizer = Tokenizer.from_file(files[0])
    expected = [len(e.ids) for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    got = sorted(map(tuple, bytebpe.count_tokens(rows(spark, texts), files[0], limit=10).collect()))
    assert got == [(i, len((t or "").encode()), n, n > 10) for i, (t, n) in enumerate(zip(texts, expected))]


def test_special_tokens_do_not_form_across_documents(spark, files):
    got = bytebpe.count_tokens(rows(spark, ["<|endoftext|>", "<|endof", "text|>"]).coalesce(1), files[0], limit=1).orderBy("doc_id").collect()
    assert got[0].n_tokens == 1 and got[1].n_tokens > 1 and got[2].n_tokens > 1


def tokens(text, byte_bpe, pieces):
    """(id, bytes) of the text's tokens in both vocabularies; none if one of them can't spell it."""
    if not text:
        return [], []
    letters = {c: b for b, c in enumerate(bytebpe.byte_letters())}
    a = [(i, bytes(letters[c] for c in byte_bpe.id_to_token(i))) for i in byte_bpe.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()) for i in pieces.encode(text) for p in [pieces.id_to_piece(i)]]
    return (a, b) if all(b"".join(x for _, x in side) == (" " + text).encode() for side in (a, b)) else ([], [])


def test_alignment_matches_shared_ends(spark, texts, files):
    byte_bpe, pieces = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    byte_bpe.encode_special_tokens = True
    expected, count = [], Counter()
    for text in texts:
        a, b = tokens(text, byte_bpe, pieces)
        a_ends, b_ends = ([int(x) for x in np.cumsum([len(t) for _, t in side])] for side in (a, b))
        held, links, groups, i, j = set(b_ends), [], [], 0, 0
        for at, end in enumerate(a_ends):
            if end in held:
                other = b_ends.index(end, j)
                groups.append(",".join(str(x) for x, _ in a[i:at + 1]) + "|" + ",".join(str(x) for x, _ in b[j:other + 1]))
                links.append((a[at][0], b[other][0]))
                i, j = at + 1, other + 1
        count.update(links)
        expected.append((len(a), len(b), len(groups), ";".join(groups), links))
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    aligned = alignment.align(rows(spark, texts), *files)
    got = sorted(map(tuple, alignment.with_link_counts(aligned).collect()))
    assert got == [(i, *x[:4], sum(count[k] == most[k[1]] for k in x[4]), sum(count[k] for k in x[4])) for i, x in enumerate(expected)]
    assert sum(x[3] != "" for x in expected) > 2000


def test_tokens_of_empty_tables(spark, files):
    none = rows(spark, ["a"]).where("false")
    assert bytebpe.count_tokens(none, files[0], limit=1).count() == 0
    assert alignment.with_link_counts(alignment.align(none, *files)).count() == 0


def mined(held, asked, positives=5, negatives=3):
    """Every anchor against every vector, one at a time."""
    def whole(x):
        return [int(np.floor(np.float64(np.float32(c)) * 256)) for c in x]
    held, asked = ([(i, whole(x), k) for i, x, k, _ in side if None not in (i, x, k) and all(c is not None and np.isfinite(c) for c in x)]
                   for side in (held, asked))
    found = []
    for i, x, k in asked:
        scored = sorted((-sum(a * b for a, b in zip(x, y)), j, other) for j, y, other in held if j != i)
        for score, positive, _ in [s for s in scored if s[2] == k][:positives]:
            fit = [(j, -s) for s, j, other in scored if other != k and -50 * score <= -100 * s <= -95 * score][:negatives]
            found += [(i, positive, rank, j, -score, s) for rank, (j, s) in enumerate(fit, 1)]
    return sorted(found)


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    r = np.random.default_rng(4)
    centres = r.normal(size=(6, 8))
    held = [(int(i), (centres[i % 6] + r.normal(size=8) * (0.1 + i % 3)).tolist(), int(r.integers(3)), "x") for i in range(900)]
    held += [(i, held[7][1], i % 3, "x") for i in range(900, 960)]  # copies: ties go to the smaller id
    held += [held[0], held[50], (50, held[3][1], 1, "x")]  # repeated rows and a repeated id
    held += [(1000, None, 1, "x"), (1001, [1.0] * 8, None, "x"), (None, [1.0] * 8, 1, "x"), (1002, [float("nan")] * 8, 1, "x"), (1003, [None] * 8, 1, "x"),
             (1050, [0.0] * 8, 1, "x"), (1100, [2.0, 1.0], 1, "x"), (1150, [], 2, "x"), (1200, [-100.0] * 8, 2, "x")]
    asked = [x for x in held if x[0] is not None and x[0] % 50 == 0]
    schema = "vec_id long, embedding array<float>, label int, rank string"
    monkeypatch.setattr(negatives, "BLOCK_VECTORS", 100)
    monkeypatch.setattr(negatives, "BLOCK_SEEKERS", 16)
    monkeypatch.setattr(negatives, "CLUSTER_MEMBERS", 4)
    vectors, anchors = spark.createDataFrame(held, schema), spark.createDataFrame(asked, schema)
    expected = mined(held, asked)
    assert len(expected) > 100 and sorted(map(tuple, negatives.hard_negatives(anchors, vectors).collect())) == expected
    assert negatives.hard_negatives(anchors.where("false"), vectors).count() == negatives.hard_negatives(anchors, vectors.where("false")).count() == 0


def test_a_walk_ends_once_no_vector_can_score_higher():
    r = np.random.default_rng(5)
    near, far = r.normal(size=(1500, 8)) * 5 + 100, r.normal(size=(20_000, 8)) * 5 - 100
    vectors = np.concatenate([far, near]).astype(np.int16)
    keys = np.stack([np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64)])
    seekers = np.array([[i, 0, -1, 0, -2**62, 2**62] for i in range(40)]).T
    walk = negatives.Walk(seekers, (near[:40]).astype(np.int16), 3, True)
    looked, keep = [], walk._keep
    walk._keep = lambda seeker, ids, score: (looked.append(len(ids)), keep(seeker, ids, score))
    walk.meet(keys, vectors)
    best = np.argsort(-(near[:40].astype(np.int16).astype(int) @ vectors.T.astype(int)), axis=1, kind="stable")[:, :3]
    assert np.array_equal(walk.found[1].reshape(40, 3), best) and len(looked) <= 3
