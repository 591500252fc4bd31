"""Text operators on small made-up tables: brute force, round trips, held-out accuracy and odd rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillcast.llm import (
    boilerplate, decontamination, language, language_model, near_duplicates, pages, quality, sentence_pieces, token_files,
    vector_index, words as w)

SYLLABLES = {"en": "the and ing ion ent for tha nde".split(), "de": "sch ein ich und ver gen üb ße".split()}
ODD_TEXTS = [None, "", " \n\t ", "!!! 123", "a", "x" * 5000, "word " * 3000, "\n\n", "ünï   cödé ▁"]


def _text(rng, lang="en", count=80):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count))


def _docs(spark, texts, **more):
    """Documents with ids from 0 and, for name clashes, columns called like the operators' own."""
    rows = [(i, t, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    kinds = "".join(f", {k} string" for k in more)
    return spark.createDataFrame(rows, f"doc_id long, text string{kinds}").withColumn("score", F.lit("mine")).withColumn("id", F.lit(None).cast("int"))


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    return folder


def _words(text):
    """Words by plain Python, to compare with."""
    return [x for x in (text or "").encode().lower().split()]


def test_words_match_a_plain_split():
    texts = [*ODD_TEXTS, "The THE the x", "a\x0bb\x0cc", "É É é"]
    found = w.words(pa.array(texts, pa.string()))
    names = {}
    for i, text in enumerate(texts):
        assert len(found.of(i)) == len(_words(text))
        for hash_, word in zip(found.of(i).tolist(), _words(text)):
            assert names.setdefault(word, hash_) == hash_
    assert len(set(names.values())) == len(names)


def test_words_do_not_depend_on_the_piece_size(monkeypatch):
    rng = random.Random(1)
    texts = pa.array([_text(rng, count=rng.randint(0, 30)) for _ in range(50)] + ["y" * 300])
    whole = w.words(texts)
    monkeypatch.setattr(w, "PIECE_BYTES", 64)
    cut = w.words(texts)
    assert (whole.hashes == cut.hashes).all() and (whole.bounds == cut.bounds).all() and (whole.ends == cut.ends).all()


def test_language_accuracy_and_odd_rows(spark):
    rng = random.Random(2)
    langs = ["en", "de"] * 100
    docs = _docs(spark, [_text(rng, x, 12) for x in langs], lang=langs)
    model = language.fit(docs.where("doc_id < 150"))
    found = language.predict(docs, model)
    assert found.where("doc_id >= 150 and lang_pred = lang").count() >= 48
    assert found.where("score < 0 or score > 1").isEmpty()
    odd = {r.doc_id: r for r in language.predict(_docs(spark, ODD_TEXTS), model).collect()}
    assert [odd[i].lang_pred for i in range(4)] == ["und"] * 4 and odd[2].score == 0 and odd[8].lang_pred in ("en", "de")
    nothing = language.fit(docs.where("false"))
    assert language.predict(docs, nothing).where("lang_pred != 'und'").isEmpty()


def test_language_model_beats_word_counts(spark):
    rng = random.Random(3)
    docs = _docs(spark, [_text(rng, rng.choice(["en", "de"]), 60) for _ in range(400)])
    model = language_model.fit(docs.where("doc_id < 300"))
    assert model.tokens == 300 * 61
    rows = language_model.score(docs, model).where("doc_id >= 300").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)

    # Word counts alone, by plain Python.
    texts = {r.doc_id: r.text for r in docs.collect()}
    counts = {}
    for i in range(300):
        for word in [*_words(texts[i]), None]:
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for r in rows[:20]:
        tokens = [*_words(texts[r.doc_id]), None]
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(t in counts for t in tokens))
        want = sum(np.log10((counts.get(t, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens)
        assert abs(r.base_score - want) < 1e-6
    odd = language_model.score(_docs(spark, ODD_TEXTS), model).orderBy("doc_id").collect()
    assert [r.n_tokens for r in odd[:3]] == [1, 1, 1] and all(np.isfinite(r.score) for r in odd)
    empty = language_model.fit(docs.where("false"))
    assert language_model.score(docs.limit(2), empty).where("n_known = 0").count() == 2


def test_rare_words_are_counted_like_frequent_ones(spark, monkeypatch):
    rng = random.Random(4)
    docs = _docs(spark, [_text(rng, "en", 40) for _ in range(60)])
    scores = []
    for most in (1 << 18, 20):
        monkeypatch.setattr(language_model, "FREQUENT_WORDS", most)
        rows = language_model.score(docs, language_model.fit(docs.where("doc_id < 40").coalesce(1))).orderBy("doc_id").collect()
        scores.append([(r.n_known, round(r.base_score, 6)) for r in rows])
    assert scores[0] == scores[1]


def test_token_files_round_trip(spark, tokenizers, tmp_path):
    from tokenizers import Tokenizer

    rng = random.Random(5)
    texts = [*ODD_TEXTS, *(_text(rng, "de", rng.randint(1, 900)) for _ in range(40)), "two  spaces", "a\n b", "end \n", "<|endoftext|> x"]
    file = f"{tokenizers}/byte_bpe_50k.json"
    docs = _docs(spark, texts)
    token_files.write(docs.repartition(3), str(tmp_path / "files"), file, length=64)
    rows = token_files.read(spark, str(tmp_path / "files")).orderBy("key").collect()
    plain, start = Tokenizer.from_file(file), 0
    for row, text in zip(rows, texts, strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    name = sorted(os.listdir(tmp_path / "files" / "tokens"))[0]
    ids, mask = token_files.TokenFile(str(tmp_path / "files" / "tokens" / name)).sequence(0)
    assert len(ids) == len(mask) == 64 and mask[0]


def test_quality_on_held_out_rows(spark):
    rng = random.Random(6)
    good = [rng.random() < 0.6 for _ in range(600)]
    texts = [_text(rng, "en", 40) + ("" if ok else " " + " ".join(["BUY!!", "$$$"] * 5)) for ok in good]
    docs = _docs(spark, texts, source=[f"s{i % 5}" for i in range(600)], lang=["en"] * 600)
    labels = spark.createDataFrame([(i, ok) for i, ok in enumerate(good[:300])] + [(None, True), (3, None), (5, not good[5])], "doc_id long, good boolean")
    rows = quality.score_quality(docs, labels).where("doc_id >= 300").collect()
    assert sum((r.quality_score >= 0.5) == good[r.doc_id] for r in rows) >= 285
    odd = _docs(spark, ODD_TEXTS, source=[None] * 9, lang=[None] * 9)
    assert quality.score_quality(odd, labels.where("false")).where("quality_score = 0.5").count() == 9
    both = docs.limit(200).unionByName(odd.withColumn("doc_id", F.col("doc_id") + 1000))
    assert quality.score_quality(both, labels).where("quality_score between 0 and 1").count() == 209


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(7)
    vectors = rng.standard_normal((3000, 24)) * rng.uniform(0.5, 1.5, (3000, 1))
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors.astype(np.float32).astype(float))]
    odd = [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24), (5060, [1.0]), (None, [1.0] * 24), (7, rows[7][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in vector_index.nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    data = np.array([v for _, v in rows])
    hits = 0
    for q in range(0, 3000, 20):
        scores = (data * data[q]).sum(axis=1)
        best = sorted((i for i in range(3000) if i != q), key=lambda i: (-scores[i], i))[:20]
        hits += len(set(best) & {i for i, _ in found[q]})
        assert found[q] == sorted(found[q], key=lambda x: (-x[1], x[0])) and len(found[q]) == 20
    assert set(found) == set(range(0, 3000, 20)) and hits >= 0.9 * 150 * 20
    few = vector_index.nearest(table.where("vec_id < 5"), F.col("vec_id") % 20 == 0)
    assert [r.vec_id for r in few.collect()] and few.count() == 4
    assert vector_index.nearest(table.where("false"), F.col("vec_id") % 20 == 0).isEmpty()


def test_site_lines(spark):
    body = [f"own words of page {i}" for i in range(40)]
    texts = [f"{b}\n  All rights reserved. \n\n" if i % 2 else b for i, b in enumerate(body)]
    docs = _docs(spark, texts + ODD_TEXTS, site=["a"] * 20 + ["b"] * 20 + [None] * 9)
    rows = boilerplate.drop_lines(docs, site="site", ratio=0.3, dropped="gone").orderBy("doc_id").collect()
    for i, r in enumerate(rows[:40]):
        assert r.text == (f"{body[i]}\n\n" if i % 2 else body[i]) and r.gone == i % 2
    assert [r.text for r in rows[40:]] == ODD_TEXTS
    # Copies of one page count once, so they keep their lines.
    copies = _docs(spark, ["same\npage"] * 50, site=["a"] * 50)
    assert boilerplate.drop_lines(copies, site="site").where("text = 'same\\npage'").count() == 50


def test_long_lines_and_small_sites(spark):
    passage, middle, short = (" ".join(f"{x}{i}" for i in range(n)) for x, n in (("p", 50), ("m", 30), ("s", 5)))
    # Of 1,000 pages, 6 have all three lines; 12 have the middle one, over half of the ratio of 2%.
    texts = [f"page {i}" + (f"\n{passage}\n{short}" if i < 6 else "") + (f"\n{middle}" if i < 12 else "") for i in range(1000)]
    small = [f"page {i}\nAll rights reserved" for i in range(3)] + [f"page {i}\nAll rights reserved" for i in range(2)]
    docs = _docs(spark, texts + small, site=[None] * 1000 + ["b"] * 3 + ["c"] * 2)
    rows = boilerplate.drop_lines(docs, site="site", dropped="gone").orderBy("doc_id").collect()
    assert [r.text for r in rows[:1000]] == [f"page {i}" + (f"\n{short}" if i < 6 else "") for i in range(1000)]
    assert [r.gone for r in rows[:13]] == [2] * 6 + [1] * 6 + [0]
    assert [r.text for r in rows[1000:]] == ["page 0", "page 1", "page 2", *small[3:]]


def _near(texts, percent=75):
    """Groups by comparing all pairs of shingle sets."""
    sets = []
    for text in texts:
        x = _words(text)
        sets.append({tuple(x[i:i + 5]) for i in range(len(x) - 4)} if len(x) >= 5 else {tuple(x)} if x else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group, [len(s) for s in sets]


def test_near_copies_against_all_pairs(spark):
    rng = random.Random(8)
    texts = [*ODD_TEXTS, "a", "A"]
    for size in (3, 6, 30, 150):
        for _ in range(4):
            base = _text(rng, "en", size).split()
            for _ in range(12):
                copy = list(base)
                for _ in range(rng.randint(0, max(1, size // 40))):
                    copy[rng.randrange(size)] = "changed"
                texts.append(" ".join(copy))
    group, sizes = _near(texts)
    rows = near_duplicates.group(_docs(spark, texts).repartition(5)).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == group and [r.n_shingles for r in rows] == sizes
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    assert near_duplicates.group(_docs(spark, texts).where("false")).isEmpty()


def test_near_copies_in_a_crowded_bucket(spark, monkeypatch):
    # All documents share one bucket, and most are linked with one other only.
    monkeypatch.setattr(near_duplicates, "_bands", lambda classes: classes.select("class", F.lit(0).cast("long").alias("band")))
    monkeypatch.setattr(near_duplicates, "BLOCK", 100)
    rng = random.Random(13)
    texts = []
    for _ in range(150):
        base = _text(rng, "en", 60)
        texts += [base, f"{base} more"]
    rows = near_duplicates.group(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == [i - i % 2 for i in range(300)]


def test_alike_documents_that_are_not_linked(spark, monkeypatch):
    # All share about 70% of their shingles with each other, and only the last two over 75%.
    monkeypatch.setattr(near_duplicates, "BLOCK", 100)
    compared, links = [], near_duplicates._links
    monkeypatch.setattr(near_duplicates, "_links", lambda pairs, *more: compared.append(pairs.count()) or links(pairs, *more))
    base = [f"w{i}" for i in range(1000)]
    texts = [" ".join([*base, *(f"own{k}x{i}" for i in range(210))]) for k in range(300)]
    texts.append(f"{texts[-1]} more")
    rows = near_duplicates.group(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == [*range(300), 299]
    # Not each with each: that would be 45,000 pairs.
    assert sum(compared) < 30 * len(texts)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    labels = {r.node: r.label for r in near_duplicates.connected(edges).collect()}
    assert all(labels[i] == 0 for i in range(1, 41)) and labels[101] == 100


def test_leaks_with_edits(spark):
    rng = random.Random(9)
    items = [_text(rng, "en", n).split() for n in [15, 20, 30, 40, 55] * 8]
    texts, want = [], []
    for i, item in enumerate(items):
        copy = list(item)
        for _ in range(len(item) // 10):
            place = rng.randrange(len(copy))
            copy[place:place + 1] = rng.choice([[], ["new"], [copy[place], "more"]])
        texts.append("\n ".join([_text(rng, "en", 50), " ".join(copy).upper(), _text(rng, "en", 50)]))
        want.append(i)
    texts += [_text(rng, "en", 200) for _ in range(40)] + ODD_TEXTS
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(90, None), (91, ""), (92, "the and"), (None, "x")], "item_id long, text string")
    rows = decontamination.find_leaks(_docs(spark, texts), table).orderBy("doc_id").collect()
    hits = sum([x.item for x in r.leaks] == [i] for i, r in zip(want, rows))
    assert hits >= 36 and all(not r.leaks for r in rows[len(items):])
    assert decontamination.find_leaks(_docs(spark, texts), table.where("false")).where("size(leaks) > 0").isEmpty()


def test_leaks_wherever_the_edits_are(spark):
    rng = random.Random(11)
    names = [f"w{i}" for i in range(5000)]
    items = [rng.choices(names, k=n) for n in [40, 45, 59, 130, 300] * 6 + [3, 5, 7] * 4]
    texts = []
    for i, item in enumerate(items):
        most, copy = len(item) // 10, list(item)
        # The first words, the last words or words all over the item are changed.
        places = [range(most), range(len(item) - most, len(item)), range(0, len(item), 10)][i % 3]
        for place in list(places)[:most]:
            copy[place] = "changed"
        texts.append(" ".join(rng.choices(names, k=50) + copy + rng.choices(names, k=50)))
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    for row in decontamination.find_leaks(_docs(spark, texts), table).collect():
        assert [(x.item, x.first_word, x.edits) for x in row.leaks] == [(row.doc_id, 50, len(items[row.doc_id]) // 10)]
    too_many = " ".join(["changed"] * 5 + items[0][5:])
    assert decontamination.find_leaks(_docs(spark, [too_many]), table).where("size(leaks) > 0").isEmpty()


def test_edits_by_start_against_a_table_of_distances():
    rng = np.random.default_rng(12)
    for _ in range(200):
        item, text = rng.integers(0, 4, rng.integers(1, 9)), rng.integers(0, 4, rng.integers(0, 15))
        below = [len(item)]
        column = list(range(len(item), -1, -1))
        for word in text[::-1]:
            new = [0] * (len(item) + 1)
            for k in range(len(item) - 1, -1, -1):
                new[k] = min(column[k + 1] + (item[k] != word), column[k] + 1, new[k + 1] + 1)
            column = new
            below.append(new[0])
        assert decontamination.edits_by_start(item, text) == below[:0:-1]


def test_edit_distance():
    a = np.arange(10)
    assert decontamination.edit_distance(a, np.concatenate([[77, 78], a, [79]])) == 0
    assert decontamination.edit_distance(a, np.array([0, 1, 2, 4, 5, 6, 99, 7, 8, 9])) == 2


@pytest.mark.parametrize("most", [10 ** 6, 0])
def test_pieces_round_trip(spark, tokenizers, most):
    rng = random.Random(10)
    texts = [*ODD_TEXTS[:-1], *(_text(rng, x, 50) for x in ("en", "de") * 10), " two  spaces \n", "日本語 \U0001f600 ok\ttab"]
    model = f"{tokenizers}/piece_bpe_32k.model"
    encoded = sentence_pieces.encode(_docs(spark, texts), model, decoded="same", runs_per_task=most)
    rows = sentence_pieces.decode(encoded.withColumnRenamed("text", "was"), model).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [r.same for r in rows] == [t or "" for t in texts]


def test_pieces_need_no_shuffle_or_stored_dictionary(spark, tokenizers, capsys):
    """However many different words there are, encoding is one pass over the texts."""
    docs = _docs(spark, ["some words", "a\x00b"])
    encoded = sentence_pieces.encode(docs, f"{tokenizers}/piece_bpe_32k.model", decoded="same")
    encoded.explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Exchange" not in plan and "Join" not in plan and "Scan parquet" not in plan
    assert [r.same for r in encoded.orderBy("doc_id").collect()] == ["some words", "a\x00b"]


def test_best_segmentation_against_all_segmentations(spark, tokenizers):
    model = f"{tokenizers}/piece_bpe_32k.model"
    table, content, _ = sentence_pieces.piece_table(spark, model)
    scores = {r.piece: r.score for r in table.collect()}

    def best(text):
        """The best score of each beginning of a text, over all its segmentations."""
        found = [0.0]
        for end in range(1, len(text) + 1):
            found.append(max(found[k] + scores[text[k:end]] for k in range(end) if text[k:end] in scores))
        return found[-1]

    rng = random.Random(11)
    long_word = "".join(rng.choices("a the ing ion ent sch over q zz".split(), k=90))[:200]
    texts = ["thering", "a", "a  b", "versch ein", "(1999)--end", _text(rng, count=30), long_word]
    assert len(long_word) == 200
    for row in sentence_pieces.encode(_docs(spark, texts), model).collect():
        found = [content[i].decode() for i in row.piece_ids]
        marked = "▁" + row.text.replace(" ", "▁")
        assert "".join(found) == marked and abs(sum(scores[p] for p in found) - best(marked)) < 1e-9


PAGE = """<!doctype html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<header><a href=/>Home</a></header><nav><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></nav>
<div class="cookie-notice">We use cookies on this site for many good reasons.</div>
<article><h1>A  title &amp; more</h1><p><b>First paragraph has quite a few words,
over two lines.<br><p>Short.</p><p>See <a href=x>this</a> page for more of the same story</p></article>
<section id="comments"><p>I liked this very much, thank you for the article!</p></section>
<form><p>Subscribe to our letter now</p><input></form><footer>&copy; 2024 Someone &middot; All rights"""


def test_main_text_of_pages(spark):
    raw = [PAGE, None, "", "plain", "<p", "<<<>>>", "<article><p>cut off in the mid", "&lt;p&gt; <a 'x>y</a>"]
    rows = pages.extract(spark.createDataFrame(list(enumerate(raw)), "page_id long, html string")).orderBy("page_id").collect()
    assert rows[0].text == ("A title & more\nFirst paragraph has quite a few words, over two lines.\nShort.\n"
                            "See this page for more of the same story")
    assert [r.text for r in rows[1:3]] == ["", ""] and rows[6].text == "cut off in the mid"
    assert all(r.n_chars == len(r.text) for r in rows)


@pytest.mark.parametrize("tag", ["<button>", "<select>", "<noscript>", "<template>", "<svg>", "<svg width='1'/>"])
def test_an_element_without_its_end_tag_hides_nothing_else(tag):
    tree, rest = pages.train(), "and the rest of it goes on for quite a few more words"
    name = tag.strip("<>").split()[0]
    assert pages.main_text(f"<article><p>The story starts {tag}{rest}<p>{rest}</article>", tree) == f"The story starts {rest}\n{rest}"
    later = f"<article><p>The story {tag}{rest}<p>{rest} <{name}>hidden</{name}></article>"
    assert pages.main_text(later, tree) == f"The story {rest}\n{rest}"


def test_a_head_without_its_end_tag():
    tree, story = pages.train(), "<article><p>A story of some words</article>"
    for head in ("<title>T</title><body>", "<title>T</title><meta charset=x>", "<script>'<p>no</p></head>'</script>", "<title>T"):
        assert pages.main_text(f"<html><head>{head}{story}", tree) == "A story of some words"
    assert pages.main_text(f"{story}<script>var a = 1; <p>no", tree) == "A story of some words"
