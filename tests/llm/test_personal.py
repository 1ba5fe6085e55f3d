"""Personal data: the rules against their plain patterns, the random field against all labelings, and careless spellings.

All addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from llm.samples import DOCS, odd_rows, prose
from dryspell.llm import personal


def plain_luhn(digits):
    return sum(int(d) if i % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_rules(text):
    out = []
    for kind, pattern in enumerate((r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                                    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"), 1):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 1 or kind == 2 and all(int(p) < 256 for p in m[0].split("."))
                    or kind == 3 and 12 <= len(digits) <= 19 and plain_luhn(digits) or kind == 4 and 9 <= len(digits) <= 15):
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def test_rules_equal_their_plain_patterns():
    rng = random.Random(8)
    pieces = ["a.b@c.de", "@", "x@y", ".f.gh", "_", " ", "  ", "-", "+", "+1", "4539578763621486", "1.2.3.4", ".5", "0300.1", "255", "(", ")", "é", "12", "777", "a"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 14))) for _ in range(20_000)]
    for text in texts:
        assert [(m.start, m.kind, m.end) for m in personal.known(text)] == plain_rules(text), text


def card(rng):
    digits = "".join(rng.choice("0123456789") for _ in range(15))
    return next(digits + d for d in "0123456789" if plain_luhn(digits + d))


def letters(rng, n=4):
    return "".join(rng.choice("abcdefgh") for _ in range(n))


def example(rng, kind):
    return {1: lambda: f"{letters(rng, 6)}.{rng.randrange(99)}@{letters(rng)}.example.org", 2: lambda: ".".join(str(rng.randrange(10, 256)) for _ in range(4)),
            3: lambda: card(rng), 4: lambda: f"+{rng.randrange(1, 99)} ({rng.randrange(100, 999)}) {rng.randrange(100, 999)}-{rng.randrange(1000, 9999)}"}[kind]()


@pytest.fixture(scope="module")
def field():
    rng = random.Random(1)
    texts = [f"{prose(rng, 9)} {example(rng, k)} {prose(rng, 30)} {rng.randrange(3000)} then {example(rng, k)} or {rng.randrange(10**15, 10**16)}."
             for _ in range(150) for k in (1, 2, 3, 4)]
    return personal.fit_field([personal.mentions(t) for t in texts])


def test_messages_give_exact_chances_without_loops(field):
    texts = ["12 of 4539578763621486 and 4539578763621487 or (at) 3", "555-1234, 90 x 1.2.3", "none"]
    graph = personal.build_graph([personal.mentions(t) for t in texts])
    # Without the link between neighbours 1 and 2 there is no loop, as they are also alike.
    graph = graph._replace(links=np.array([link for link in graph.links.tolist() if link != [1, 2, 0]]))
    assert 2 in graph.links[:, 2]
    n, exact = len(graph.kinds), np.zeros((len(graph.kinds), 5))
    for labels in itertools.product(range(5), repeat=n):
        if all(k in (0, y) for k, y in zip(graph.kinds, labels, strict=True)):
            score = sum(graph.features[i] @ field.features[:, y] for i, y in enumerate(labels) if not graph.kinds[i])
            score += sum(field.links[t, labels[a], labels[b]] for a, b, t in graph.links)
            exact[range(n), labels] += np.exp(score)
    assert np.allclose(personal.label(graph, field, close=1e-9), exact / exact.sum(axis=1, keepdims=True), atol=1e-6)


def test_careless_spellings_need_support(spark, field):
    """A damaged copy far from the original is found; in a text without the original it is left alone."""
    rng, draw = random.Random(5), np.random.default_rng(5)
    rows, wanted = [], {}
    for i in range(400):
        kind = 1 + i % 4
        full = example(rng, kind)
        text = personal.damage(personal.Mention(0, 0, kind, full), draw)
        if personal.known(text):
            continue
        before = f"{full} {prose(rng, 200)} " if i % 8 < 4 else prose(rng, 200) + " "
        rows.append((i, f"{before}{text} {prose(rng, 20)}"))
        wanted[i] = (len(before), len(before) + len(text))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    hits = {True: 0, False: 0}
    for r in personal.find_personal(docs, field).collect():
        spans = [tuple(map(int, s.split(":")[1:])) for s in r.spans.split(",") if s]
        hits[r.doc_id % 8 < 4] += any(a < wanted[r.doc_id][1] and b > wanted[r.doc_id][0] for a, b in spans)
    supported = sum(i % 8 < 4 for i in wanted)
    assert hits[True] >= 0.9 * supported
    assert hits[False] <= 0.03 * (len(wanted) - supported)


def test_two_numbers_side_by_side(field):
    text = "4539578763621486 1234567890123456"
    assert personal.known(text) == []
    assert [(m.kind, m.plain) for m in personal.mentions(text)] == [(3, False), (0, False)]


def test_odd_documents(spark):
    rows = [*odd_rows(), (90, "7" * 60_000 + " a@b.c " + "x" * 60_000 + "@", None, None, None), (91, "é +49 30 1234567, a_b@c.d", None, None, None)]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "'old' AS spans", "1 AS n_ip", "2 AS kind")
    got = personal.find_personal(docs, personal.learn_field(docs))
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "kind", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
    got = got.collect()
    assert len(got) == len(rows)
    for r in got:
        base = plain_rules(r.text) if r.text and len(r.text) < 50_000 else [(60_001, 1, 60_006)] if r.doc_id == 90 else []
        listed = ",".join(f"{personal.KINDS[k - 1]}:{a}:{b}" for a, k, b in base)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(x[1] == k for x in base) for k in (1, 2, 3, 4)]
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))
    empty = docs.limit(0)
    assert personal.find_personal(empty, personal.learn_field(empty)).collect() == []
