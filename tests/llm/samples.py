"""Small tables for the tests of the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    """``n`` invented words in sentences and lines."""
    out = []
    for i in range(n):
        word = "".join(rng.choice("abdeéiklmnorstuß") for _ in range(rng.randint(1, 7))) if rng.random() < 0.5 else f"w{rng.randrange(vocabulary)}"
        out.append(word + rng.choice(["", "", "", ",", ".\n"]) + rng.choice([" ", " ", "  ", "\t"]))
    return "".join(out)


def odd_rows() -> list[tuple]:
    """Documents with nulls, empty, blank, one-word, repetitive and very long texts, and repeated rows."""
    rng = random.Random(3)
    long_text = prose(rng, 30_000)
    rows = [
        (1, None, None, None, None), (2, "", "en", "a", 0), (3, " \t\n ", "en", "a", 4), (4, "one", "en", "b", 3),
        (5, "the same words " * 60, "en", "b", None), (6, long_text, "de", "a", len(long_text)),
        (7, "x" * 50_000, None, "a", 50_000), (8, "twin text of a few words here", "en", None, 29),
        (9, "twin text of a few words here", "en", "a", 29), (9, "twin text of a few words here", "en", "a", 29),
        (10, "café \u00a0 İstanbul Σίσυφος ÅΩ e\u0301 <|endoftext|> don't 12ab 日本語 #*$ | x\x0by\x85z", "fr", "c", 70),
    ]
    return rows + [(20 + i, prose(rng, rng.randint(1, 400)), "en", rng.choice("aaab"), 1) for i in range(40)]
