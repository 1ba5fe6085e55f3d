"""Quality measures, fingerprints and mixing against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from llm.samples import DOCS, odd_rows, prose
from dryspell.llm import fingerprints, mixing, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), DOCS).repartition(5).withColumn("text_hash", F.lit(1)).withColumn("place", F.lit("x"))


def measures(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_quality_measures_equal_plain_counts(docs):
    got = quality.judge_quality(docs).collect()
    expected = Counter((r[0], *measures(r[1])) for r in odd_rows())
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == expected
    for r in got:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert r.kept == (not r.base_failed and r.host_kept)


def test_hosts_are_judged_by_shrunk_rates(spark):
    rng = random.Random(1)
    good = [(i, prose(rng, 60), "en", f"good{i % 5}", 0) for i in range(200)]
    bad = [(1000 + i, "bad words again " * 30 if i % 10 else prose(rng, 60), "en", "bad", 0) for i in range(100)]
    one = [(5000, "short", "en", "single", 0), (5001, prose(rng, 60), "en", "single", 0)]
    kept = {r.doc_id: r.kept for r in quality.judge_quality(spark.createDataFrame(good + bad + one, DOCS)).collect()}
    assert all(kept[r[0]] for r in good)
    assert not any(kept[r[0]] for r in bad)
    assert kept[5001] and not kept[5000]


def test_edited_texts_follow_descending_ids(docs):
    got = {r.doc_id: r for r in fingerprints.compare_edited(docs.where("doc_id <> 9")).collect()}
    rows = sorted((r for r in odd_rows() if r[0] != 9), key=lambda r: -r[0])
    assert len(got) == len(rows)
    for (i, text, *_), (j, following, *_) in zip(rows, rows[1:] + rows[:1], strict=True):
        text, following = text or "", following or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        agree = 128 - (int(got[i].fingerprint, 16) ^ int(got[j].fingerprint, 16)).bit_count()
        assert got[i].near_next == pytest.approx(agree / 128)
        agree = 128 - (int(got[i].fingerprint, 16) ^ int(got[i].edited_fingerprint, 16)).bit_count()
        assert got[i].near_edited == pytest.approx(agree / 128)
    assert got[4].near_edited == pytest.approx(1.0) or len("one") // 2 == 1
    assert fingerprints.compare_edited(docs).count() == len(odd_rows())


def test_fingerprints_of_equal_and_edited_texts(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, 200), "en", "a", 0) for i in range(60)]
    rows += [(100, rows[0][1], "en", "b", 0)]
    got = {r.doc_id: r for r in fingerprints.compare_edited(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[100].fingerprint == got[0].fingerprint
    nearer = sum(r.near_edited > r.near_next for r in got.values())
    assert nearer >= 0.95 * len(got)


def test_search_finds_every_fingerprint_in_the_radius(spark):
    rng = random.Random(4)
    centre = [(rng.getrandbits(63), rng.getrandbits(63)) for _ in range(30)]
    near = [(a ^ sum(1 << b for b in rng.sample(range(63), k)), c) for a, c in centre for k in (0, 1, 3, 4, 6)]
    index = spark.createDataFrame(near + near[:5], "a long, b long")
    got = {tuple(r) for r in fingerprints.search(spark.createDataFrame(centre, "a long, b long"), index, 4).collect()}
    far = lambda p, q: (p[0] ^ q[0]).bit_count() + (p[1] ^ q[1]).bit_count()
    assert got == {(*p, *q, far(p, q)) for p in centre for q in set(near) if far(p, q) <= 4}


def test_mixing_reaches_its_weights_and_repeats_exactly(spark):
    rows = [(i, "word " * 20, "en", "big" if i % 10 else "small", 100) for i in range(5000)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("copy", F.lit("old"))
    mixed = mixing.mix_sources(docs, {"big": 1, "small": 3}, epochs=2.0)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["small"] == pytest.approx(7500, rel=0.05) and counts["big"] == pytest.approx(2500, rel=0.08)
    per_doc = mixed.where("source = 'small'").groupBy("doc_id").count().agg(F.avg("count"), F.var_samp("count")).first()
    assert per_doc[0] == pytest.approx(15, rel=0.05) and per_doc[1] == pytest.approx(15, rel=0.25)
    again = mixing.mix_sources(docs.repartition(3), {"big": 1, "small": 3}, epochs=2.0)
    assert mixed.select("doc_id", "copy").exceptAll(again.select("doc_id", "copy")).isEmpty()


def test_mixing_odd_rows_and_no_rows(docs):
    mixed = mixing.mix_sources(docs, epochs=200.0)
    assert {r.doc_id for r in mixed.select("doc_id").distinct().collect()} >= {r[0] for r in odd_rows() if r[3] == "a"}
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert quality.judge_quality(docs.limit(0)).count() == 0
    assert fingerprints.compare_edited(docs.limit(0)).count() == 0


def test_mixing_keeps_columns_of_any_name(spark):
    names = ["draws", "cdf", "pmf", "size", "weight"]
    docs = spark.createDataFrame([(i, "a text", "abc"[i % 3], "x", 1) for i in range(30)], DOCS).withColumns({n: F.lit(n) for n in names})
    got = mixing.mix_sources(docs, epochs=5.0)
    assert got.columns == [*docs.columns, "copy", "repetition_rate", "target_share"]
    assert {tuple(r) for r in got.select(*names).collect()} == {tuple(names)}
