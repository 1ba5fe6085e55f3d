"""Repeated passages and near copies against brute force. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from llm.samples import DOCS, odd_rows, prose
from dryspell.llm import near_duplicates, repeats
from dryspell.operators.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def without_repeats(texts: list[str | None], window: int = 35) -> list[tuple]:
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def passages() -> list[tuple]:
    """Documents that share passages of 34, 35, 36 and 90 words, overlap each other's, or repeat a phrase for long."""
    rng = random.Random(8)
    shared = [prose(rng, n).split() for n in (34, 35, 36, 90, 200)]
    rows = odd_rows() + [(900, "a b " * 400, "en", "a", 0), (901, "a b c " * 30, "en", "a", 0), (902, "z " * 36, "en", "a", 0)]
    for i in range(60):
        parts = [prose(rng, rng.randint(0, 50))]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(shared)
            start = rng.choice([0, 0, rng.randrange(len(p))])
            parts += [" ".join(p[start:start + rng.randint(30, 200)]), rng.choice(["", prose(rng, 20)])]
        rows.append((1000 + i, "\n".join(parts), "en", "b", 0))
    return rows


@pytest.mark.parametrize("window", [35, 12])
def test_repeated_windows_are_removed_and_nothing_else(spark, window):
    rows = passages()
    docs = spark.createDataFrame(rows, DOCS).repartition(6).withColumn("n_words", F.lit("old"))
    got = Counter((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in repeats.remove_repeats(docs, window).collect())
    assert got == Counter((r[0], *x) for r, x in zip(rows, without_repeats([r[1] for r in rows], window), strict=True))
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def edited(rng: random.Random, text: str, n: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def test_copies_and_near_copies_share_a_class(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, 150), "en", "a", 0) for i in range(0, 2000, 10)]
    expected = {r[0]: r[0] for r in rows}
    for base in (0, 10, 20):
        text = rows[base // 10][1]
        for k in range(1, 9):
            rows.append((base + k, text if k < 3 else edited(rng, text, 1 + k % 3), "en", "b", 0))
            expected[base + k] = base
    # Each of these resembles one text but not each other: up to 15 of 146 shingles differ from it, up to 30 between two.
    for k in range(60):
        rows.append((2000 + k, edited(rng, rows[3][1], 3), "en", "b", 0))
        expected[2000 + k] = 30
    rows += [(5000, None, None, None, None), (5001, "", "", "", 0), (5002, "few words", "", "", 0), (5003, "few  words", "", "", 0), (5004, "few word", "", "", 0)]
    expected |= {5000: 5000, 5001: 5000, 5002: 5002, 5003: 5002, 5004: 5004}
    docs = spark.createDataFrame(rows + rows[:1], DOCS).withColumn("text_id", F.lit(1)).repartition(5)
    got = near_duplicates.near_duplicate_classes(docs).collect()
    assert len(got) == len(rows) + 1
    assert {r.doc_id: r.class_id for r in got} == expected
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(expected.values()))
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_near_copies_of_a_form_are_found_without_other_links(spark):
    """The two last letters are each compared with an unlike one first, and nothing else in the table is alike."""
    rng = random.Random(41)
    form = prose(rng, 300).split()
    letter = " ".join(form[:265]) + " " + prose(rng, 35)
    texts = [" ".join(form), *(" ".join(form[:200]) + " " + prose(rng, 60) + " ".join(form[260:]) for _ in range(4)),
             edited(rng, letter, 2), edited(rng, letter, 2)]
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5}


def test_few_versions_of_a_lost_original_are_compared(spark, monkeypatch):
    """Of 240 versions, most are about 0.7 alike; only those with a version of their own are closer."""
    rng = random.Random(17)
    original = prose(rng, 150)
    texts = [edited(rng, original, 3) for _ in range(200)]
    texts += [edited(rng, text, 1) for text in texts[:40]]
    counted, compare = [], near_duplicates.compare
    monkeypatch.setattr(near_duplicates, "compare", lambda pairs, *more: counted.append(pairs.count()) or compare(pairs, *more))
    others = [prose(rng, 20) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in enumerate(texts + others)], DOCS).repartition(5)
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(WORD.findall, texts)]
    alike = [(i, j) for j in range(240) for i in range(j) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    assert len(alike) >= 40 and all(got[i] == got[j] for i, j in alike)
    assert len(set(got.values())) >= len(got) - len(alike)
    assert sum(counted) < 5 * len(got)


def test_near_copies_of_an_excerpt_meet_beside_longer_texts(spark):
    rng = random.Random(12)
    rows, expected = [], {}
    for first in range(0, 1000, 20):
        excerpt = prose(rng, 200)
        longer = prose(rng, 30) + excerpt + prose(rng, 30)
        texts = [edited(rng, longer, 1) for _ in range(10)] + [edited(rng, excerpt, 2) for _ in range(2)]
        rows += [(first + i, t, "en", "a", 0) for i, t in enumerate(texts)]
        expected |= {first + i: first + 10 * (i > 9) for i in range(12)}
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == expected


def test_samples_agree_as_often_as_sets_are_alike():
    import numpy as np
    rng = np.random.default_rng(3)
    agree = []
    for _ in range(150):
        both, own = rng.integers(0, 1 << 63, 160).astype(np.uint64), rng.integers(0, 1 << 63, 40).astype(np.uint64)
        a, b = np.sort(np.concatenate((both, own[:20]))), np.sort(np.concatenate((both, own[20:])))
        agree.append((near_duplicates.sample(a, np.ones(180, np.float32)) == near_duplicates.sample(b, np.ones(180, np.float32))).mean())
    assert np.mean(agree) == pytest.approx(0.8**near_duplicates.ROWS, abs=0.04)


def test_components_of_chains_stars_and_pairs(spark):
    rng = random.Random(6)
    links = [(f"c{i:03}", f"c{i + 1:03}") for i in range(40)] + [("s", f"t{i}") for i in range(50)] + [("x", "y"), ("y", "x"), ("q", "q")]
    rng.shuffle(links)
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a string, b string")).collect()}
    assert got == {f"c{i:03}": "c000" for i in range(41)} | {"s": "s"} | {f"t{i}": "s" for i in range(50)} | {"x": "x", "y": "x"}


def test_later_links_connect_groups_as_if_all_had_been_there_at_once(spark):
    rng = random.Random(8)
    links = [(f"n{rng.randrange(60):02}", f"n{rng.randrange(60):02}") for _ in range(45)]
    first, later, both = (spark.createDataFrame(x, "a string, b string") for x in (links[:25], links[25:], links))
    got = near_duplicates._connect(components(first), later.where("a <> b")).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, components(both).collect()))


def test_few_links_are_connected_without_a_shuffle(spark, monkeypatch):
    plans, keep = [], components.__globals__["reliable_checkpoint"]

    def kept(table):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return keep(table)

    monkeypatch.setitem(components.__globals__, "reliable_checkpoint", kept)
    components(spark.createDataFrame([(f"c{i}", f"c{i + 1}") for i in range(9)], "a string, b string"))
    assert len(plans) > 2 and not any("hashpartitioning" in p for p in plans)


def test_a_long_chain_in_one_task_takes_one_round(spark, monkeypatch):
    """Spark's driver plans and follows every round, so there must not be more of them for longer chains."""
    tables, keep = [], components.__globals__["reliable_checkpoint"]
    monkeypatch.setitem(components.__globals__, "reliable_checkpoint", lambda table: tables.append(keep(table)) or tables[-1])
    links = [(i, i + 1) for i in range(500)]
    random.Random(3).shuffle(links)
    for most in (100_000, 50):
        monkeypatch.setitem(components.__globals__, "_LINKS_A_TASK", most)
        monkeypatch.setitem(components.__globals__, "_FEW_LINKS", most)
        tables.clear()
        got = components(spark.createDataFrame(links, "a long, b long").coalesce(1)).collect()
        assert sorted(map(tuple, got)) == [(i, 0) for i in range(501)]
        assert len(tables) == 2 or most == 50


def test_repeat_removal_keeps_columns_of_any_name(spark):
    names = ["spans", "partial", "row", "phrase", "span"]
    passage = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, f"a b {passage}"), (2, f"c {passage} d"), (3, None)], "doc_id long, text string")
    docs = docs.withColumns({n: F.lit(n) for n in names})
    got = repeats.remove_repeats(docs)
    assert got.columns == [*docs.columns, "n_words", "n_removed", "kept_text"]
    assert {(r.doc_id, r.kept_text, r.spans, r.partial) for r in got.collect()} == {
        (1, "a b", "spans", "partial"), (2, "c d", "spans", "partial"), (3, "", "spans", "partial")}
