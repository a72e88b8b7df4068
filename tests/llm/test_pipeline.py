"""The stages of the corpus pipeline on small made-up documents with odd rows."""

import random

import pytest

import corpus_pipeline as pipeline

WORDS = [a + b for a in "ba de ki lo mu na po ri su ta ve zo".split() for b in "ban del kir lom mun nas".split()]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, score double, leaks int"  # the last three clash


def prose(r, n):
    return " ".join(r.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def made(spark, tmp_path_factory):
    r = random.Random(1)
    item, passage = prose(r, 40), prose(r, 60)
    toxic = [prose(r, 30) + " vile rotten vile scum " * 3 + prose(r, 30) for _ in range(60)]
    clean = [prose(r, 80) for _ in range(120)]
    copied = prose(r, 100)
    odd = [None, "", "  ", copied, copied + " end", "� a " + passage + " b " + prose(r, 30), prose(r, 30) + " é" + passage + "é", prose(r, 30) + " " + item]
    texts = toxic + clean + odd
    rows = [(i, t, "xx", "made", len(t or ""), "x", 1.0, 2) for i, t in enumerate(texts)]
    rows += [rows[100], (None, clean[50] + " more", None, None, None, None, None, None)]  # a repeated row, and one without an id
    base = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i < 60)) for i in range(150)], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return docs, base, texts


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_stages_of_empty_tables_are_empty(spark, made, name, stage):
    docs, base, _ = made
    assert stage(spark, docs.where("false"), base).count() == 0


def test_each_stage_keeps_what_is_clean(spark, made):
    docs, base, texts = made
    odd = len(texts) - 8

    def ids(rows):
        assert rows.columns == docs.columns
        return sorted((r.doc_id is None, r.doc_id or 0) for r in rows.select("doc_id").collect())

    kept = [i for unnamed, i in ids(pipeline.reject_toxic(spark, docs, base)) if not unnamed]
    assert not {*range(60)} & {*kept} and {*range(60, len(texts))} <= {*kept}
    kept = ids(pipeline.drop_near_copies(spark, docs, base))
    assert [i for i in (odd + 3, odd + 4) if (False, i) in kept] == [odd + 3] and kept.count((False, 100)) == 1 and {(False, odd + i) for i in range(3)} <= {*kept}
    cut = {r.doc_id: r for r in pipeline.cut_repeats(spark, docs, base).where("doc_id >= 180").collect()}
    assert cut[odd + 5].text.startswith("� a") and len(cut[odd + 5].text) < 300 and "�" not in cut[odd + 6].text
    assert cut[odd + 6].n_chars == len(cut[odd + 6].text) and cut[odd + 7].text == texts[odd + 7] and cut[odd].text == ""
    everything = ids(docs)
    everything.remove((False, odd + 7))
    assert ids(pipeline.reject_leaks(spark, docs, base)) == everything


def test_the_whole_run_packs_what_is_left(spark, made):
    _, base, texts = made
    packed = {r.doc_id for r in pipeline.run(spark, base).select("doc_id").collect()}
    assert not packed & {*range(60), len(texts) - 1} and {*range(60, 180)} <= packed
