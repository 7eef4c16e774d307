"""Quality rules, toxicity, quality grades and main-text extraction."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from nowcast.llm import html_text, quality_grades, quality_rules, text_features, toxicity
from nowcast.llm.corpus import whole_text
from tests.llm.conftest import prose

WORD = r"[^\x20\x09-\x0D]+"


def counts(text: str) -> tuple[int, ...]:
    """The documented counts by brute force."""
    words = re.findall(WORD, text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {k for i, w in enumerate(windows) if often[w] > 1 for k in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_rule_counts_match_brute_force(docs, odd_texts):
    rows = quality_rules.judge(docs, whole_text()).collect()
    assert len(rows) == len(odd_texts) + 1
    for r in rows:
        found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert found == counts(odd_texts[r.row.doc_id] or ""), r.row.doc_id


def test_rules_keep_prose_and_every_column(docs):
    kept = quality_rules.keep_sound(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {3, 4, 5, 6, 9, 10}


def test_no_documents_give_no_rows(no_docs):
    assert quality_rules.keep_sound(no_docs).count() == 0
    assert html_text.page_texts(no_docs.selectExpr("doc_id page_id", "text url", "text html")).count() == 0


def test_toxicity_generalises_to_unseen_texts():
    texts = [prose(i, 120) + (" you vile wretch " if i % 4 == 0 else " ") + prose(i + 900, 40) for i in range(400)]
    toxic = np.arange(400) % 4 == 0
    model = toxicity.fit(texts[:300], toxic[:300], 0.25)
    scores = model.score(texts[300:] + [""], model.weights != 0)
    assert (scores[:-1][toxic[300:]] >= toxicity.TOXIC_FROM).all()
    assert (scores[:-1][~toxic[300:]] < toxicity.TOXIC_FROM).all()
    assert 0 <= scores[-1] <= 1


def labelled(spark, n: int = 240):
    """Made-up documents, every fourth toxic, and their labels."""
    texts = [prose(i, 50) + (" you vile wretch " if i % 4 == 0 else " ") + prose(i + 900, 20) for i in range(n)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return docs, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(n)], "doc_id long, toxic int")


def test_held_out_labels_leave_the_scores_unchanged(spark, tmp_path):
    docs, labels = labelled(spark)
    scores = []
    for flipped in (False, True):
        folder = str(tmp_path / str(flipped))
        held_out = [i for i in range(240) if zlib.crc32(str(i).encode()) % 4 == 2]
        toxic = F.when(F.col("doc_id").isin(held_out) & F.lit(flipped), 1 - F.col("toxic")).otherwise(F.col("toxic"))
        docs.write.parquet(f"{folder}/documents.parquet")
        labels.withColumn("toxic", toxic).write.parquet(f"{folder}/labels.parquet")
        scores.append(sorted(toxicity.document_toxicity(spark, folder).collect()))
    assert scores[0] == scores[1]
    assert {r.doc_id for r in scores[0] if r.held_out} == set(held_out)
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in scores[0])


def test_models_without_labels_or_documents(spark, docs, no_docs):
    no_labels = spark.createDataFrame([], "doc_id long, toxic int, grade int")
    assert {r.score < 0.01 for r in toxicity.score(docs, toxicity.fit_on(docs, no_labels)).collect()} == {True}
    model = quality_grades.fit_on(docs, no_labels)
    assert {tuple(r[1:]) for r in quality_grades.grade_texts(docs, model, least=1).collect()} == {(0.0, 0.0)}
    assert quality_grades.grade_texts(no_docs, model, least=1).count() == 0


def test_grades_of_unseen_texts(spark):
    """Made-up junk, marked and good texts; every fifth is held out."""
    kinds = (" ### $$$" * 9, " obnoxious blather again", "")
    rows = [(i, prose(i, 60) + kinds[i % 3], i % 3) for i in range(600)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality_grades.fit_on(texts.select("doc_id", "text"), texts.where("doc_id % 5 > 0").select("doc_id", "grade"))
    graded = quality_grades.grade_texts(texts, model, least=1).where("doc_id % 5 = 0").collect()
    assert np.mean([round(r.expected_grade) == r.doc_id % 3 for r in graded]) > 0.9


def test_one_kind_of_label_gives_its_share():
    model = toxicity.fit(["a b c"], np.array([False]), 0.0)
    assert model.score(["anything"], model.weights != 0)[0] < 0.01


def test_grades_are_ordered_and_probabilities():
    junk = [" ".join(f"{w}###" for w in prose(i, 60).split()) for i in range(150)]
    marked = [prose(i, 60) + " obnoxious blather again" for i in range(200, 350)]
    good = [prose(i, 60) for i in range(400, 550)]
    texts, grades = junk + marked + good, np.repeat([0, 1, 2], 150)
    model = quality_grades.fit(texts, grades, {0: 0.3, 1: 0.3, 2: 0.4})
    p = model.probabilities(["###a### ###b### ###c###", prose(900, 60)], model.weights != 0)
    assert np.allclose(p.sum(axis=1), 1) and (p >= 0).all()
    means = [model.probabilities(t, model.weights != 0) @ [0, 1, 2] for t in (junk, marked, good)]
    assert means[0].mean() < means[1].mean() < means[2].mean()


def test_scoring_keeps_every_row(docs):
    model = toxicity.fit(["a b c"], np.array([False]), 0.0)
    assert toxicity.score(docs, model).count() == docs.count()


def test_main_text_leaves_boilerplate_out():
    page = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header>Site</header>
    <nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies.</div>
    <article><header><h1>A &amp; B</h1></header><p>First<b>ly</b>\n this.<br>That.<p>Short.<script>var x="<p>";</script>
    <form>Name <input></form><div id="comments"><p>Nice post!</p></div></article>
    <aside>More</aside><footer>&copy; Me</footer></body></html>"""
    assert html_text.main_text(page) == "A & B Firstly this. That. Short."


def test_main_text_of_broken_pages():
    assert html_text.main_text("") == ""
    assert html_text.main_text("<article><p>open <i>ended &lt") == "open ended <"
    assert html_text.main_text("<article>" + "<p>word one two</p>" * 3_000).count("word") == 3_000


def test_layout_words_do_not_hide_the_article():
    text = prose(7, 30)
    for page in (
        '<div class="layout has-sidebar"><article>{}</article></div>',
        '<div class="with-sidebar"><div class="content">{}</div></div>',
        '<article id="search-engines">{}</article>',
        '<article class="post tags-linux">{}</article>',
        '<div class="sidebar-page"><main>{}</main><div class="sidebar">More pages</div></div>',
        '<article>{}</article><section class="comments"><article class="comment">Nice post!</article></section>',
    ):
        assert html_text.main_text(page.format(text)) == text


def test_neighbours_decide_on_a_doubtful_block():
    """A paragraph that is one link looks like a menu, but not between two paragraphs of prose."""
    link, text = '<p><a href="x">The full report</a></p>', f"<p>{prose(8, 40)}</p>"
    (block,) = html_text.text_blocks(link)
    assert html_text.content_odds(block, "The full report") < 0
    assert html_text.main_text(link) == ""
    assert "The full report" in html_text.main_text(text + link + text)


def test_minimum_cut_is_the_cheapest_labelling():
    random = np.random.default_rng(3)
    for _ in range(50):
        odds = random.normal(size=6).tolist()
        ties = [{} for _ in odds]
        for a, b in [(0, 1), (1, 2), (2, 3), (3, 4), (4, 5), (0, 3), (2, 5)]:
            ties[a][b] = ties[b][a] = float(random.random())
        edges = [(a, b, w) for a in range(6) for b, w in ties[a].items() if a < b]

        def cost(content):
            wrong = sum(abs(o) for o, c in zip(odds, content) if c != (o > 0))
            return wrong + sum(w for a, b, w in edges if content[a] != content[b])

        best = min(cost([bool(n >> i & 1) for i in range(6)]) for n in range(64))
        assert np.isclose(cost(html_text.minimum_cut(odds, ties)), best)


def test_repeated_share_sees_every_short_phrase():
    """Made-up texts that repeat one phrase of a few characters."""
    phrases = ["Und ", "ab", "to be ", "x", *(f"w{i} " for i in range(40))]
    share = text_features.repeated_share([phrase * 100 for phrase in phrases] + ["too short", ""])
    for phrase, found in zip(phrases, share):
        assert found == 1 - len(phrase) / (len(phrase) * 100 - 23)
    assert share[-2:].tolist() == [0, 0]
