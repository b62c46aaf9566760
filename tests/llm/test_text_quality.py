"""Languages, toxicity, quality and page texts: held-out accuracy and odd rows, all invented."""

import itertools
import random
from html.parser import HTMLParser

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import language, quality, queries, toxicity
from tessera.llm.crf import forward_backward
from tessera.llm.html_text import extract_text, visible_text

ODD = [(-1, None), (-2, ""), (-3, " \n "), (-4, "123 !?"), (-5, "\n".join(["one line"] * 3000))]


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(2)
    lengths, moves = np.array([4, 1, 3]), rng.standard_normal((2, 2))
    scores = rng.standard_normal(8)
    got, counts = forward_backward(scores, lengths, moves)
    want, pairs, start = [], np.zeros((2, 2)), 0
    for n in lengths:
        total, ones, seen = 0.0, np.zeros(n), np.zeros((2, 2))
        for path in itertools.product((0, 1), repeat=int(n)):
            weight = np.exp(scores[start : start + n] @ np.array(path) + sum(moves[a, b] for a, b in itertools.pairwise(path)))
            total += weight
            ones += weight * np.array(path)
            for a, b in itertools.pairwise(path):
                seen[a, b] += weight
        want.extend(ones / total)
        pairs += seen / total
        start += n
    assert np.allclose(got, want) and np.allclose(counts, pairs)


@pytest.mark.parametrize(("job", "label", "found", "false"), [(queries.toxicity_scores, "toxic", 0.6, 0.02), (queries.quality_scores, "quality", 0.95, 0.1)])
def test_held_out_documents(spark, sf001, job, label, found, false):
    rows = job(spark, sf001).filter("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    shares = {r[0]: r[1] for r in rows.groupBy(label).agg(F.avg("predicted")).collect()}
    assert shares[1] >= found and shares[0] <= false, shares


def test_languages_held_out(spark, sf001):
    rows = queries.document_languages(spark, sf001).filter("held_out").join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    assert rows.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] >= 0.97


def test_more_languages_than_a_word_has_bits(spark):
    # made-up languages, each with letters of its own
    texts = [(i, " ".join([chr(0x4E00 + 8 * i + k) * 5 for k in range(8)]), f"l{i:02}") for i in range(66)]
    documents = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = language.fit_languages(documents, F.lit(True))
    assert model.decide([t for _, t, _ in texts])[0] == [name for _, _, name in texts]


def test_filter_holds_every_gram_and_few_others():
    rng = np.random.default_rng(5)
    members = {f"l{n:02}": rng.integers(0, 1 << 63, 3000).astype(np.uint64) for n in range(70)}
    model = language.LanguageFilter.build(members)
    others = rng.integers(0, 1 << 63, 20_000).astype(np.uint64)
    for n, name in enumerate(sorted(members)):
        assert model.bit(model.languages(members[name]), n).all()
        assert abs(model.bit(model.languages(others), n).mean() - model.false_rate[n]) < 0.003


def test_texts_without_known_grams_get_the_commonest_language(spark):
    # made-up rows: more texts of the second language, and a text whose letters no language has
    rows = [(i, f"alpha beta gamma {i}", "aa") for i in range(3)] + [(i, f"zeta rho omega {i}", "zz") for i in range(3, 9)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True))
    names, scores = model.decide(["日 本", "x", "alpha", "12"])
    assert names == ["zz", "zz", "aa", "und"] and scores.tolist()[:2] == [0, 0] and scores[2] > 0.9


def test_odd_rows(spark):
    odd = spark.createDataFrame([(i, t, 0.5, "xx") for i, t in [*ODD, ODD[0]]], "doc_id long, text string, score double, lang string")
    model = language.LanguageFilter.build({"aa": language.grams(["one line only"])[0], "bb": language.grams(["etwas ganz anderes"])[0]})
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify_language(odd, model).collect()}
    assert found[-1] == found[-2] == found[-3] == found[-4] == ("und", 0.0) and found[-5][0] == "aa"
    for scored in (toxicity.tag_toxicity(odd, toxicity.fit_toxicity([])), quality.score_quality(odd, quality.fit_quality([]))):
        rows = scored.collect()
        assert len(rows) == 6 and all(0 <= r["score"] <= 1 for r in rows)
        assert all(r["score"] == 0 for r in rows if r["doc_id"] in (-1, -2, -3))
        assert scored.limit(0).count() == 0


def test_spans_mark_offending_words():
    # made-up insult, learned from labelled texts
    rng = random.Random(3)
    plain = [" ".join(f"word{rng.randrange(500)}" for _ in range(30)) for _ in range(120)]
    sample = [(f"{t}. {t[:40]} grubble {t[-30:]}", 1) for t in plain[:50]] + [(t, 0) for t in plain[50:]]
    model = toxicity.fit_toxicity(sample)
    text = "A calm day. You grubble, go home."
    strongest, _, spans = toxicity.tag_texts([text, "A calm day."], model.chain, toxicity.WordScores(model.chain))
    assert [text[s["start"] : s["end"]] for s in spans[0]] == ["grubble"] and not spans[1] and strongest[0] > strongest[1]


def test_a_long_text_leaves_room_for_the_others():
    # made-up insult; the first toxic text is far longer than all others together
    rng = random.Random(4)
    plain = [" ".join(f"word{rng.randrange(500)}" for _ in range(30)) for _ in range(120)]
    sample = [(". ".join(plain[i % 120] for i in range(7000)), 1)]
    sample += [(f"{t}. {t[:40]} grubble {t[-30:]}", 1) for t in plain[:50]] + [(t, 0) for t in plain[50:]]
    model = toxicity.fit_toxicity(sample)
    text = "A calm day. You grubble, go home."
    spans = toxicity.tag_texts([text], model.chain, toxicity.WordScores(model.chain))[2]
    assert [text[s["start"] : s["end"]] for s in spans[0]] == ["grubble"]


def test_page_layout():
    page = """<title>no</title><h1>Big   title</h1>intro <b>bold</b>text<br>next<p>One<p>Two &amp; three<div hidden>no</div>
    <ul><li>a<li>b<ul><li>b1</ul></ul><ol start=3><li>x</ol><table><tr><th>Name<th>Qty<tr><td>apple<td>3</table>
    <span style="display:none">no</span><script>"</p>no"</script>end 1 < 2<!-- no -->"""
    assert visible_text(page) == ("Big title\n\nintro boldtext\nnext\n\nOne\n\nTwo & three\n\n- a\n- b\n  - b1\n\n3. x\n\n"
                                  "Name   Qty\napple  3\n\nend 1 < 2")


@pytest.mark.parametrize(("attributes", "shown"), [
    ('style="overflow: hidden"', True), ('title="hidden costs" style="color:red"', True), ("style='backface-visibility:hidden'", True),
    ('data-style="display:none"', True), ('title="style=display:none"', True), ('style="display:none; display:block"', True),
    ('style="color:red" hidden', False), ('title="a"hidden=""', False), ('style="color:red; DISPLAY : none"', False),
    ("style=visibility:hidden", False), ('style="display:none !important; display:block"', False)])
def test_only_hidden_elements_are_left_out(attributes, shown):
    assert visible_text(f"<div {attributes}>inside</div> after") == ("inside\nafter" if shown else "after")


def test_quotes_in_tags_hide_no_text():
    page = "<a href=/x title=Bob's>Bob</a> says <b>this is kept</b> and it's back <i>end</i>"
    assert visible_text(page) == "Bob says this is kept and it's back end"
    rng = random.Random(12)
    parts = ["a", "b=1", "c=it's", 'd="x > y"', "e='<b>'", 'f=5"', "g = 'q'", "h=\"it's\"", "/", "i=a=b'c", "disabled"]
    for _ in range(500):  # made-up tags; the standard library's parser tells where each ends
        html = "".join(f"<p {' '.join(rng.sample(parts, rng.randrange(5)))}>text{n}'\"</p>" for n in range(4))
        seen = []
        parser = HTMLParser()
        parser.handle_data = seen.append
        parser.feed(html)
        parser.close()
        assert visible_text(html).split() == "\n".join(seen).split()


def test_visible_children_and_dialogs():
    page = """a<div style="visibility:hidden">no<p style="visibility: visible">yes<b> too</b></p>no</div>b
    <dialog>closed</dialog><dialog open>open</dialog><div style="display:none">no<p style="visibility:visible">no</p></div>"""
    assert visible_text(page).split() == ["a", "yes", "too", "b", "open"]


def test_broken_pages(spark):
    pages = [(1, None), (2, ""), (3, "<"), (4, "<div>" * 50_000 + "deep"), (5, "</td></table><td>x"), (6, "<script>x"), (7, '<a b="x')]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(pages, "page_id long, html string")).collect()}
    assert got == {1: "", 2: "", 3: "<", 4: "deep", 5: "x", 6: "", 7: '<a b="x'}
