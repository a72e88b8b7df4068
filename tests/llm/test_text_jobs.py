"""Text jobs against brute-force versions and round trips, on small rows built here (all texts are made up)."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockweave.llm import chat, language, leaks, maxscore, neardup, packing, pagetext, quality, repeats, toxicity
from stockweave.llm.text import Texts, labelled_sample

WORDS = [a + b for a in "ba de ki lo mu na po ri su ta ve zo".split() for b in "ban del kir lom mun nas".split()]
SCHEMA = "doc_id long, text string, row string, score int"  # two columns with names that results use


def prose(random, n):
    return " ".join(random.choice(WORDS) for _ in range(n))


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, texts)], SCHEMA)


@pytest.fixture(scope="module")
def corpus():
    """Prose with copies, near copies, shared passages, and odd texts."""
    r = random.Random(5)
    texts = [prose(r, n) for n in (3, 40, 80, 120, 200, 900)]
    passage = prose(r, 90)
    texts += [texts[2], texts[3].upper(), prose(r, 30) + " " + passage, passage + "\n" + prose(r, 50), passage * 2]
    for k in (1, 4, 9, 20):  # more and more edits
        words = texts[4].split()
        for i in r.sample(range(len(words)), k):
            words[i] = "edit" + str(i)
        texts.append(" ".join(words))
    return texts + [None, "", "  \n", "one", "One", "é" * 500, "ab" * 600, "x y", "a\tb\x0bc"]


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))}


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_all_pairs(spark, corpus, width):
    sets, group = [shingles(t, width) for t in corpus], list(range(len(corpus)))
    for _ in corpus:
        for a in range(len(sets)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = neardup.near_duplicates(documents(spark, corpus), width, 80).collect()
    assert sorted(map(tuple, rows)) == [(i, len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))]


def test_near_duplicates_of_a_large_group_are_one_component(spark):
    r = random.Random(1)
    base, texts = prose(r, 100).split(), []
    for i in range(400):
        words = list(base)
        words[r.randrange(100)] = f"w{i}"
        texts.append(" ".join(words))
    assert neardup.near_duplicates(documents(spark, texts), 2, 80).where("kept").count() == 1


def test_repeated_ids_and_null_ids_are_kept_as_rows(spark):
    rows = neardup.near_duplicates(documents(spark, ["a b c", "a b c", "q", None], [7, 7, None, None])).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in rows) == [("7", "7"), ("7", "7"), ("None", "None"), ("None", "None")]


def test_repeats_match_brute_force(spark, corpus):
    size, seen = 100, {}
    data = [(t or "").encode() for t in corpus]
    for text in data:
        for i in range(len(text) - size + 1):
            seen[text[i:i + size]] = seen.get(text[i:i + size], 0) + 1
    for row in repeats.without_repeats(documents(spark, corpus), size).select("row.doc_id", "kept", "n_bytes", "spans").collect():
        text = data[row.doc_id]
        gone = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - size + 1):
            if seen[text[i:i + size]] > 1:
                gone[i:i + size] = True
        assert bytes(row.kept) == np.frombuffer(text, np.uint8)[~gone].tobytes(), row.doc_id
        assert sum(s.length for s in row.spans) == gone.sum() and row.n_bytes == len(text)


def test_repeats_of_an_anchor_in_many_shards_are_merged(spark, monkeypatch):
    r = random.Random(3)
    passage = prose(r, 60)
    texts = [prose(r, 30) + f" {i} " + passage + f" {i} " + prose(r, 30) for i in range(40)]
    whole = repeats.without_repeats(documents(spark, texts), 150).select("row.doc_id", "kept").collect()
    monkeypatch.setattr(repeats, "SHARD_STRETCHES", 3)
    assert sorted(repeats.without_repeats(documents(spark, texts), 150).select("row.doc_id", "kept").collect()) == sorted(whole)
    assert all(passage.encode() not in bytes(row.kept) for row in whole)


def test_common_stretches_are_removed_like_others(spark, monkeypatch):
    r = random.Random(8)
    passage = prose(r, 80)
    # Six texts lack its first bytes, so the stretches around its first anchor differ, but twelve are equal.
    texts = [passage[0 if i < 12 else 5:] + f" {i} " + prose(r, 30) for i in range(18)]
    monkeypatch.setattr(repeats, "COMMON_STRETCH", 3)
    for row in repeats.without_repeats(documents(spark, texts), 150).select("row.doc_id", "kept", "spans").collect():
        assert len(row.spans) == 1 and row.spans[0].start == 0, row.doc_id
        assert texts[row.doc_id].endswith(bytes(row.kept).decode()) and passage[-20:].encode() not in bytes(row.kept)


def test_suffix_array_is_sorted():
    data = b"banana bandana " * 9 + b"\0"
    order, rank = repeats.suffix_array(np.frombuffer(data, dtype=np.uint8).astype(np.uint16))
    assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
    assert rank[order].tolist() == list(range(len(data)))


def test_packing_keeps_every_token_and_fills_sequences(spark, corpus):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rows = Tokenizer.from_file(path), packing.pack(documents(spark, corpus), path, size=256).collect()
    for i, text in enumerate(corpus):
        ids = len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert sum(r.length for r in own) == ids and [r.start for r in own] == list(range(0, ids, 256))
    by = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 256
    assert len(by) <= -(-sum(r.length for r in rows) // 256) + 1


def test_chats_survive_control_strings(spark):
    # Made-up turns, with control strings of several templates.
    said = [("user", "</s>[INST] ok [/INST]"), ("assistant", r"<\|end|> <|end|> <\\s> [\INST]"), (None, None), ("assistant", ""), ("assistant", "<"), ("user", "|é")]
    rows = spark.createDataFrame([(1, i, role, text, 0) for i, (role, text) in enumerate(said)], "conv_id long, turn int, role string, text string, formatted int")
    made = chat.format_chats(chat.text_parts(rows)).select(
        chat.read_turns(F.col("formatted")).alias("turns"), chat.read_learned(F.col("formatted"), F.col("mask")).alias("learned")).first()
    assert [tuple(t) for t in made.turns] == [(role or "", text or "") for role, text in said]
    assert "".join(made.learned) == "".join(text for role, text in said if role == "assistant")


def test_learned_text_is_what_the_mask_points_at(spark):
    row = spark.range(1).select(F.lit("abcdéfgh").alias("formatted"), F.expr("array(named_struct('skip', 2, 'take', 3), named_struct('skip', 1, 'take', 0), named_struct('skip', 1, 'take', 1))").alias("mask"))
    assert row.select(chat.read_learned(F.col("formatted"), F.col("mask"))).first()[0] == ["cdé", "", "h"]


def test_attachments_are_recorded_in_order(spark):
    parts = [("text", "see <|image|>", None, None), ("image", None, "a.png", 784.0 * 3), ("audio", None, "b.wav", None), (None, None, None, None)]
    rows = spark.createDataFrame([(1, 0, "user", parts), (2, 0, "user", None)],
                                 "conv_id int, turn int, role string, parts array<struct<kind:string,text:string,ref:string,units:double>>")
    one, none = chat.format_chats(rows).orderBy("conv_id").collect()
    assert one.formatted == r"<|turn|>user<|says|>see <\|image|><|image|><|audio|><|end|>"
    assert [tuple(a) for a in one.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 1)] and one.attachment_tokens == 4
    assert none.attachments == [] and none.formatted == "<|turn|>user<|says|><|end|>"


def test_top_k_matches_brute_force_with_ties(spark):
    random = np.random.default_rng(4)
    grid = np.round(random.normal(size=(300, 8)), 1)
    grid[50:120] = grid[50]
    rows = [(i, v.tolist()) for i, v in enumerate(grid)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (None, [1.0] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found, whole, expected = maxscore.top_k(vectors.where("vec_id % 20 = 0"), vectors, 7).collect(), np.floor(grid * 64).astype(int), []
    for q in range(0, 300, 20):
        score = whole @ whole[q]
        expected += [(q, k + 1, i, score[i]) for k, i in enumerate([i for i in np.lexsort((np.arange(300), -score)) if i != q][:7])]
    assert sorted(map(tuple, found)) == expected


def test_page_text_is_the_article():
    tree = pagetext.grow(pagetext.LABELLED)
    page = """<html><head><title>T</title><style>p{}</style><script>var t="<p>no</p>";</script></head><body><header>Site</header><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">We use cookies and so on and on.</div><article><h1>A &amp; B</h1><p>One <b>bold</b>\n word<br>more <a href=x>link</a>.<p>Two</p>
      <aside>Side</aside><form><label>Mail</label></form><div class="comments"><p>First!</p></div></article><footer>&copy; me</footer></body></html>"""
    assert pagetext.main_text(page, tree) == "A & B One bold word more link. Two"
    assert pagetext.main_text("<p>" + "word " * 50 + "</p><ul><li><a href=a>x</a></li></ul>", tree) == ("word " * 50).strip()
    for odd in ("", "<", "<p", "<!-- never ends", "<a href='x", "&", "</p></div>", "<script>x"):
        assert isinstance(pagetext.main_text(odd, tree), str)


def test_running_text_overrules_tags_and_names():
    tree, text = pagetext.grow(pagetext.LABELLED), ["long " * 60 + str(i) for i in range(4)]
    body, menu = "".join(f"<p>{t}</p>" for t in text), "<nav><a href=/>Home</a></nav>"
    comments = '<div class="comments"><p>' + "said " * 40 + "</p></div>"
    cards = "".join(f"<article><a href=/{i}>More news {i}</a></article>" for i in range(3))
    for page in (f'{menu}<div class="content has-sidebar"><article>{body}</article></div>{comments}', f'{menu}<div class="content has-sidebar">{body}</div>',
                 f"{menu}<form>{body}</form>", f"{menu}<div>{body}</div>{cards}", f"{menu}<article>{body}{comments}</article>"):
        assert pagetext.main_text(page, tree) == " ".join(text), page[:80]


def test_long_comments_never_replace_a_short_article():
    tree, short, said = pagetext.grow(pagetext.LABELLED), "brief " * 30 + "end", "<p>" + "said " * 200 + "</p>"
    for comments in (f'<div class="comments">{said}{said}</div>', f'<section id="comments"><article>{said}</article><article>{said}</article></section>'):
        for page in (f"<article><p>{short}</p>{comments}</article>", f"<article><p>{short}</p></article>{comments}",
                     f'<div class="post comments-open"><article><p>{short}</p></article></div>{comments}'):
            assert pagetext.main_text(page, tree) == short, page[:80]


def test_leaks_near_the_limit_are_mostly_found():
    """Edits of all kinds, at random places, in made-up items with and without spaces."""
    r = random.Random(12)
    plain = [prose(r, r.randrange(15, 60)) for _ in range(100)]
    unspaced = ["".join(chr(r.randrange(0x4E00, 0x5200)) for _ in range(r.randrange(30, 90))) for _ in range(100)]
    for items in (plain, unspaced):
        held = leaks.Items.of(list(range(100)), items, 0.2)
        for share, least in ((0.0, 1), (0.05, 1), (0.12, 0.98), (0.18, 0.9)):
            texts = []
            for item in items:
                letters = list(item)
                for at in sorted(r.sample(range(len(letters)), int(share * len(letters))), reverse=True):
                    letters[at] = r.choice(["", "x", letters[at] + "x"] if items is plain else ["", "x", "xyz"])
                texts.append((r.choice(items)[:50] + "".join(letters) + r.choice(items)[:50]).encode())
            found = leaks.find(Texts(np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum([0, *map(len, texts)])), held)
            assert len({doc for doc, item, *_ in found if doc == item}) >= least * 100, share


def test_leaks_are_found_exact_and_edited(spark):
    r = random.Random(8)
    items = [prose(r, 30) for _ in range(20)]
    texts, held = [None, "", prose(r, 500)], set()
    for i, item in enumerate(items):
        words = item.split()
        if i % 2:
            words[7], words[15] = "changed", "words"
        texts.append(prose(r, 200) + " " + " ".join(words) + " " + prose(r, 20))
        held.add((i + 3, str(i)))
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, " ")], "item_id int, text string")
    rows = leaks.leaks(documents(spark, texts), benchmark)
    assert rows.count() == len(texts)
    found = {tuple(x) for x in rows.select("row.doc_id", F.inline("leaks")).select("doc_id", "item_id").collect()}
    assert found <= held and len(found) >= 19


def test_items_of_earlier_passes_are_let_go(spark, monkeypatch):
    r = random.Random(3)
    items = [prose(r, 20) for _ in range(12)]
    docs, benchmark = documents(spark, [prose(r, 20) + " " + x for x in items]), spark.createDataFrame([*enumerate(items)], "item_id int, text string")
    monkeypatch.setattr(leaks, "PASS_BYTES", 600)
    rows = leaks.leaks(docs, benchmark)
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") <= 1
    assert {tuple(x) for x in rows.select("row.doc_id", F.inline("leaks")).select("doc_id", "item_id").collect()} == {(i, str(i)) for i in range(12)}


def test_leaks_are_found_wherever_edits_and_words_stand(spark):
    r = random.Random(4)
    item = prose(r, 30)
    spread = " ".join(w[:2] + "x" + w[3:] if i % 3 == 1 else w for i, w in enumerate(item.split()))
    dense = "".join("#" if i % 6 == 2 else c for i, c in enumerate(item))
    unspaced = "".join(chr(r.randrange(0x4E00, 0x9000)) for _ in range(40))  # made-up lines without spaces
    texts = [prose(r, 90) + " " + spread + " " + prose(r, 90), prose(r, 9) + dense, unspaced[::-1] + unspaced + unspaced[5:20], prose(r, 300)]
    rows = leaks.leaks(documents(spark, texts), spark.createDataFrame([(1, item), (2, unspaced)], "item_id int, text string"))
    found = {(x.doc_id, x.item_id): x for x in rows.select("row.doc_id", F.inline("leaks")).collect()}
    assert set(found) == {(0, "1"), (1, "1"), (2, "2")}
    assert (found[2, "2"].start, found[2, "2"].length, found[2, "2"].edits) == (120, 120, 0) and found[0, "1"].edits == 10


def test_classifiers_learn_and_take_odd_texts(spark):
    r = random.Random(2)
    texts = [prose(r, 60) + (" *** ### " * 9 if i % 3 == 0 else "") + (" vile rotten vile" if i % 4 == 0 else "") + " " + prose(r, 40) for i in range(600)]
    docs = documents(spark, [*texts, None, "", " "])
    labels = spark.createDataFrame([(i, int(i % 3 > 0), int(i % 4 == 0)) for i in range(400)] + [(None, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    good = {x.doc_id: x.score for x in quality.quality_scores(docs, docs, labels).collect()}
    bad = {x.doc_id: x for x in toxicity.toxicity(docs, docs, labels).select("row.doc_id", "score", "passages").collect()}
    assert len(good) == len(bad) == 603 and all(0 <= s <= 1 for s in good.values())
    assert np.mean([(good[i] >= 0.7) == (i % 3 > 0) for i in range(400, 600)]) > 0.95
    assert np.mean([(bad[i].score >= 0.5) == (i % 4 == 0) for i in range(400, 600)]) > 0.95
    passage = bad[404].passages[0]
    assert texts[404][passage.start:passage.start + passage.length] == "vile rotten vile"
    assert bad[600].score < 0.5 and bad[601].passages == []
    none = labels.where("false")
    assert {x.score for x in quality.quality_scores(docs, docs, none).collect()} == {0.5}
    assert toxicity.toxicity(docs, docs, none).where("size(passages) > 0").count() == 0


def test_labelled_texts_with_a_common_line_are_all_sampled(spark):
    r = random.Random(9)
    line, base = prose(r, 12), prose(r, 100).split()
    texts = [line + " " + " ".join(f"w{r.randrange(10**6)}" for _ in range(30)) for _ in range(200)]
    copies = [" ".join([*base[:i], "edit", *base[i + 1:]]) for i in range(100)]
    labels = spark.createDataFrame([(i, 1) for i in range(300)], "doc_id long, toxic int")
    kept = {x.text for x in labelled_sample(documents(spark, texts + copies), labels, "toxic", 1000).collect()}
    assert set(texts) <= kept and len(kept) < 200 + 25


def test_languages_are_told_apart(spark):
    r = random.Random(6)
    letters = {"aa": "abcde", "bb": "cdefg"}
    rows = [(i, " ".join("".join(r.choice(letters[k]) for _ in range(5)) for _ in range(30)), k) for i, k in enumerate(["aa", "bb"] * 100)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 ?", None), (903, "😀 😀", None), (902, "zzzz qqqq " * 20, None)], "doc_id long, text string, lang string")
    told = {x.doc_id: x for x in language.identify(docs, docs.where("doc_id < 100")).collect()}
    assert np.mean([told[i].lang_pred == k for i, _, k in rows[100:]]) > 0.95
    assert told[900].lang_pred == told[901].lang_pred == told[903].lang_pred == "und" and not told[902].accepted


def test_languages_of_scripts_above_16_bits_are_told_apart(spark):
    r = random.Random(11)
    rows = [(i, " ".join("".join(chr(first + r.randrange(20)) for _ in range(5)) for _ in range(20)), k) for i in range(10) for k, first in (("aa", 0x10330), ("bb", 0x10480))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert all(x.lang_pred == k for x, (_, _, k) in zip(language.identify(docs.coalesce(1), docs).collect(), rows))


def test_rare_letters_of_a_large_corpus_tell_languages_apart(spark, monkeypatch):
    r = random.Random(7)
    rows = [(i, "".join(r.choices("abcde ", k=250_000)), "aa" if i % 2 else "bb") for i in range(20)]
    rows += [(50, "qwxz", "aa"), (51, "jkvy", "bb")]
    docs = spark.createDataFrame([(1, "qwxz", None), (2, "jkvy", None), (3, "abc de", None)], "doc_id long, text string, lang string")
    learned = spark.createDataFrame(rows, docs.schema)
    told = sorted(language.identify(docs, learned).collect())
    assert [x.lang_pred for x in told[:2]] == ["aa", "bb"] and min(x.score for x in told[:2]) > 0.9
    monkeypatch.setattr(language, "PASS_VALUES", 1000)
    again = sorted(language.identify(docs, learned).collect())
    assert [x.lang_pred for x in again] == [x.lang_pred for x in told]
    assert np.allclose([x.cross_entropy for x in again], [x.cross_entropy for x in told])


def test_empty_tables_give_empty_tables(spark):
    docs = documents(spark, ["a"]).where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id int, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    lang = docs.withColumn("lang", F.lit("x"))
    for made in (neardup.near_duplicates(docs), repeats.without_repeats(docs), packing.pack(docs, path), leaks.leaks(docs, benchmark),
                 quality.quality_scores(docs, docs, labels), toxicity.toxicity(docs, docs, labels), language.identify(lang, lang),
                 pagetext.extract(spark.createDataFrame([], "page_id long, url string, html string")),
                 maxscore.top_k(*[spark.createDataFrame([], "vec_id long, embedding array<float>")] * 2)):
        assert made.count() == 0


def test_links_of_copies_that_are_not_alike_to_their_centre_are_found(spark):
    """Copies with few to very many edits, and pairs that share their edits: a link is never missed."""
    r = random.Random(8)
    base, texts = prose(r, 90).split(), []
    for _ in range(150):
        words = list(base)
        for i in r.sample(range(90), r.randrange(1, 22)):
            words[i] = f"e{r.randrange(10**6)}" if r.random() < 0.7 else ""
        texts.append(" ".join(words))
        if r.random() < 0.3:
            texts.append(" ".join(words[r.randrange(4):] + ["end", f"e{r.randrange(10**6)}"]))
    sets, group = [shingles(t, 2) for t in texts], list(range(len(texts)))
    links = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert 10 < len(set(group)) < 140
    rows = neardup.near_duplicates(documents(spark, texts), 2, 80).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, rows)) == list(enumerate(group))


def test_a_group_of_edited_copies_costs_a_few_comparisons_per_member(spark, monkeypatch):
    """Most copies here are nearly, but not quite, similar enough to each other."""
    r = random.Random(4)
    base, texts, compared = prose(r, 150).split(), [], []
    for i in range(800):
        words = list(base)
        for k in r.sample(range(150), r.randrange(1, 25)):
            words[k] = f"e{r.randrange(10**6)}" if r.random() < 0.5 else ""
        texts.append(" ".join(words))
    verified = neardup.verified
    monkeypatch.setattr(neardup, "verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    neardup.near_duplicates(documents(spark, texts), 2, 80)
    assert sum(compared) < 10 * len(texts), compared
