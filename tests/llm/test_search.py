"""Ranked search against a plain loop over all items and documents."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from llm.samples import DOCS, odd_rows
from dryspell.llm import search

_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(_UPPER))


def plain_ranking(docs, items, best):
    counts = [(i, Counter(plain_terms(text))) for i, text in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    queries = {}
    for i, text in items:
        queries.setdefault(i, set()).update(plain_terms(text))
    out = set()
    for item, terms in queries.items():
        scores = []
        for i, c in counts:
            m = 10 + 90 * c.total() * n_docs // n_terms
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                                for t in terms if c[t]), i))
        scores.sort(key=lambda x: (x[0], x[1] is not None, x[1]))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(scores[:best], 1) if s}
    return out


@pytest.mark.parametrize("shard,bundle", [(8192, 256), (7, 3)])
def test_equals_a_plain_loop(spark, monkeypatch, shard, bundle):
    monkeypatch.setattr(search, "SHARD", shard)
    monkeypatch.setattr(search, "BUNDLE", bundle)
    rows = [*odd_rows(), (None, "one w1 w2 w3", "en", "a", 1), (77, "w5 W5 w5-W6_w7 É é", None, None, None), (78, "w5 W5 w5-W6_w7 É é", None, None, None)]
    items = [(1, "w1 w2 w3 w3 W5"), (2, "É one"), (3, None), (4, "... "), (5, "nowhere-to-be-found"), (6, "w5 w6 w7"), (6, "w8 few"),
             (None, "TWIN text"), *((10 + i, f"w{i} w{2 * i} w{3 * i} e the") for i in range(12))]
    got = search.rank_documents(spark.createDataFrame(rows, DOCS).repartition(3), spark.createDataFrame(items, "item_id long, text string"), best=4)
    assert {tuple(r) for r in got.collect()} == plain_ranking([(r[0], r[1]) for r in rows], items, 4)


def test_no_documents_or_items(spark):
    docs, items = spark.createDataFrame(odd_rows(), DOCS), spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert search.rank_documents(docs.limit(0), items).collect() == []
    assert search.rank_documents(docs, items.limit(0)).collect() == []
