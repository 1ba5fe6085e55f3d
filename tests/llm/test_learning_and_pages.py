"""Toxicity on held-out documents, main texts of made-up pages, and the whole pipeline."""

from __future__ import annotations

import random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm.samples import DOCS, odd_rows, prose
from dryspell.llm import extraction, queries, toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents; toxic ones hold words with one of two invented stems."""
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(1500):
        words = prose(rng, rng.randint(20, 200)).split()
        toxic = int(i % 5 == 0)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["grumbo", "Snarkel"]) + rng.choice(["s", "ed", "ish", "à", ""]))
        rows.append((i, " ".join(words), "en" if i % 3 else "fr", "a", 0))
        labels.append((i, 1, toxic if i % 50 else None))
    return spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_toxicity_on_held_out_documents(labelled):
    docs, labels = labelled
    held = queries.is_held_out(F.col("doc_id"))
    model = toxicity.fit_toxicity(docs, labels.where(~held))
    scored = toxicity.score_toxicity(docs.where(held).withColumn("score", F.lit("old")), model).collect()
    right = [(r.score >= 0.3) == (r.doc_id % 5 == 0) for r in scored]
    assert len(right) > 300 and np.mean(right) > 0.97
    assert np.mean([r.toxic == (r.doc_id % 5 == 0) for r in scored]) > 0.97


def test_thresholds_do_not_depend_on_the_size_of_the_sample(spark, monkeypatch):
    """Each made-up text is its own score: toxic ones from 0.4 to 1, nine times as many others from 0 to 0.6."""
    rng = random.Random(4)
    rows = [(i, str(rng.uniform(0.4, 1) if i % 10 == 0 else rng.uniform(0, 0.6)), "en", "a", 0) for i in range(6000)]
    labels = spark.createDataFrame([(r[0], int(r[0] % 10 == 0)) for r in rows], "doc_id long, toxic int")
    monkeypatch.setattr(toxicity, "train", lambda *_: SimpleNamespace(thresholds={}))
    monkeypatch.setattr(toxicity, "_scores", lambda _, texts: np.array(texts, float))
    for most in (6000, 600):
        monkeypatch.setattr(toxicity, "TEXTS_A_COPY", most)
        model = toxicity.fit_toxicity(spark.createDataFrame(rows, DOCS), labels)
        assert [model.default_threshold, model.thresholds["en"]] == pytest.approx([0.6, 0.6], abs=0.04)


def test_toxicity_is_learnt_from_every_labelled_document(spark, monkeypatch):
    """Copies of the model are trained on made-up texts; all that aren't held back reach them."""
    rows = [(i, f"word{i}", "en", "a", 0) for i in range(9000)]
    labels = spark.createDataFrame([(r[0], r[0] % 2) for r in rows], "doc_id long, toxic int")
    learnt = []

    def train(texts):
        learnt.append(texts.select("text").distinct().count())
        return SimpleNamespace(thresholds={})

    monkeypatch.setattr(toxicity, "train", train)
    monkeypatch.setattr(toxicity, "_scores", lambda _, texts: np.zeros(len(texts)))
    toxicity.fit_toxicity(spark.createDataFrame(rows, DOCS), labels)
    assert 7000 < learnt[0] < 7400


def test_texts_are_shuffled_once_and_only_with_a_label(spark, monkeypatch):
    """Made-up texts, one in ten of them with a label; few others may go with these."""
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("word"), "id").alias("text"), F.lit("en").alias("lang"))
    labels = docs.where("doc_id % 10 = 0").select("doc_id", (F.col("doc_id") % 20 == 0).cast("int").alias("toxic"))
    near = toxicity._likely_among(docs, labels)
    assert near.join(labels, "doc_id").count() == 300 and near.count() < 310

    plans, keep = [], toxicity.reliable_checkpoint
    monkeypatch.setattr(toxicity, "reliable_checkpoint", lambda table: plans.append(table._jdf.queryExecution().optimizedPlan().toString()) or keep(table))
    monkeypatch.setattr(toxicity, "train", lambda *_: SimpleNamespace(thresholds={}))
    monkeypatch.setattr(toxicity, "_scores", lambda _, texts: np.zeros(len(texts)))
    toxicity.fit_toxicity(docs, labels)
    above, below = plans[0].split("Join Inner")
    assert "Repartition" not in above.replace("Repartition 1, false", "") and "LeftSemi" in below


def test_toxicity_learnt_by_several_tasks(labelled, monkeypatch):
    docs, labels = labelled
    held = queries.is_held_out(F.col("doc_id"))
    monkeypatch.setattr(toxicity, "TEXTS_A_COPY", 300)
    scored = toxicity.score_toxicity(docs.where(held), toxicity.fit_toxicity(docs, labels.where(~held))).collect()
    assert np.mean([(r.score >= 0.3) == (r.doc_id % 5 == 0) for r in scored]) > 0.97


def test_toxicity_of_odd_rows_and_without_labels(spark, labelled):
    docs = spark.createDataFrame(odd_rows(), DOCS)
    for labels in (labelled[1], labelled[1].limit(0)):
        scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(labelled[0], labels)).collect()
        assert len(scored) == len(odd_rows()) and all(0 <= r.score <= 1 for r in scored)
    assert not any(r.toxic for r in scored)


PAGE = """<!doctype html><html><head><title>T</title><style>p{{}}</style></head><body class="menu-open">
<header><a href="/">Home</a> Site</header><nav><ul><li><a href=x>One</a><li>Two</ul></nav>
<div class="cookie-notice"><div>We use</div> cookies</div>
{0}
<aside>More <p>stories</p></aside><form>Mail <input name="a>b"> <button>Go</button></form>
<section id="comments"><article><p>First! A long comment by a reader.</p></article></section>
<!-- <p>no</p> --><script>var t = "</p><p>no";</script><footer>&copy; us</footer></body></html>"""
ARTICLE = """<h1>Head &amp; more</h1><p>One<br>two&nbsp;<b>th</b>ree<p>A.</p><div class=ad>Buy</div><ul><li>x &lt; y</li></ul>
<p>Last   line</p>"""
TEXT = "Head & more\n\nOne two three\n\nA.\n\nx < y\n\nLast line"


@pytest.mark.parametrize("around", ["<article>{}</article>", "<main>{}</main>", '<div class="content">{}</div>', "<article><header>{}</header></article>"])
def test_main_text_of_pages(around):
    assert extraction.main_text(PAGE.format(around.format(ARTICLE))) == TEXT


def test_a_box_of_several_lines_does_not_end_an_article():
    box = '<div class="related"><ul><li><a href=x>One</a><li><a href=y>Two</a><li><a href=z>Three</a><li>Four</ul></div>'
    page = f"<body><div><p>Other text</p></div>{box}<div><h1>Head</h1><p>The first half.</p>{box}<p>The other half.</p></div></body>"
    assert extraction.main_text(page) == "Head\n\nThe first half.\n\nThe other half."


def test_links_are_judged_by_the_lines_around_them(monkeypatch):
    menu = "<div><a href=1>Home page</a></div><div><p><a href=2>All the news</a></p><p><a href=3>Weather</a></p></div>"
    text = "<div><p>The river rose again on Monday.</p><p><a href=4>The full report is here.</a></p><p>No one was hurt.</p><p><a href=5>See a map.</a></p></div>"
    want = "The river rose again on Monday.\n\nThe full report is here.\n\nNo one was hurt.\n\nSee a map."
    assert extraction.main_text(f"<body>{menu}{text}{menu}</body>") == want
    # Line by line, without windows, the linked paragraphs look like menus.
    monkeypatch.setattr(extraction, "_WINDOW", 1)
    assert "report" not in extraction.main_text(f"<body>{menu}{text}{menu}</body>")


def test_extraction_keeps_every_row(spark):
    pages = [(1, "u", None), (2, None, ""), (3, "u", "plain text"), (4, "u", "<p>a</p>" * 20_000), (5, "u", "<nav>only</nav>"), (5, "u", "<a <b '<p>x")]
    got = extraction.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("text", F.lit(1))).collect()
    texts = {r.page_id: r.text for r in got if r.page_id < 5}
    assert len(got) == 6 and all(r.n_chars == len(r.text) for r in got)
    assert texts == {1: "", 2: "", 3: "plain text", 4: "\n\n".join("a" * 20_000)}


def test_pipeline_over_a_small_lake(spark, labelled, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs, labels = labelled
    docs = docs.unionByName(spark.createDataFrame([(9000 + r[0], *r[1:]) for r in odd_rows()], DOCS))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert 500 < len(ids) < 1100 and sum(i % 5 == 0 for i in ids if i < 1500) < 10
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()
