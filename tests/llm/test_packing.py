"""Packed sequences give back every id exactly, with little padding."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from llm.samples import DOCS, odd_rows
from dryspell.llm import packing


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_the_tokenizers_own(vocabulary):
    from tokenizers import Tokenizer
    plain, fast = Tokenizer.from_file(vocabulary), packing.WordTokenizer(vocabulary)
    texts = [r[1] or "" for r in odd_rows()] + ["!!! a.b. ... ,x, É. œuvre Œ ſ ßẞ µ ª º ŉ", "it's 's' o'clock...'ll",
                                                "ab\x1ccd \x1d e\x1e, \x1f\x1ffg\x85h\u2003i\x1c"]
    for text, ids in zip(texts, fast.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_round_trip(spark, vocabulary):
    docs = spark.createDataFrame(odd_rows(), DOCS).repartition(4)
    placed = packing.pack(packing.tokenize(docs, vocabulary), group_rows=30).collect()
    fast = packing.WordTokenizer(vocabulary)
    texts = {r[0]: r[1] or "" for r in odd_rows()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in placed:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length
    for i, text in texts.items():
        whole = next(iter(fast.encode([text]))) + (1).to_bytes(4, "little")
        own = sorted(pieces[i], key=lambda r: r.start)[::2 if i == 9 else 1]
        assert b"".join(bytes(r.ids) for r in own) == whole
        assert {r.doc_tokens for r in own} == {len(whole) // 4}
    for parts in sequences.values():
        end = 0
        for offset, size in sorted(parts):
            assert offset == end
            end += size
        assert end <= 2048
    assert packing.pack(packing.tokenize(docs.limit(0), vocabulary)).count() == 0


def test_first_fit_decreasing_equals_a_plain_scan():
    sizes = np.random.default_rng(1).integers(1, 100, 300)
    bins, offsets = packing.first_fit_decreasing(sizes, 100)
    room: list[int] = []
    for i in np.argsort(-sizes, kind="stable"):
        at = next((b for b, r in enumerate(room) if r >= sizes[i]), len(room))
        if at == len(room):
            room.append(100)
        assert (bins[i], offsets[i]) == (at, 100 - room[at])
        room[at] -= sizes[i]
