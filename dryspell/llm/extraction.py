"""Main text of web pages by the distribution of text over lines."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Markup in one pass: comments, elements without text of their own, tags with name and attributes, declarations.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|</?[a-z][^>]*>|<[!?][^>]*>""", re.I | re.S)

#: Elements that start a new line.
_LINES = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split())

#: Elements that never belong to the main text.
_ASIDE = frozenset("nav footer aside form menu button dialog head".split())

#: Words in class, id or role that name menus, adverts, notices, comments and the like.
_ASIDE_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent "
    "contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices "
    "notification pagination popup promo promotion related replies responses search share sharing sidebar signup skip "
    "social sponsor sponsored subscribe subscription toolbar widget".split())
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

#: Elements that hold the paragraphs of a text.
_CONTAINERS = frozenset("div section table td th".split())

#: Lines in a window, and lines without text of their own that end a stretch of text.
_WINDOW = 3


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _ASIDE or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    names = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)).lower()
    return bool(names) and not _ASIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", names))


def page_lines(page: str) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """By line: the page's text, its length, how much of it is links, whether it stands in an article element, and its container.

    Text of menus, adverts, forms and the like is a line of length 0.
    """
    lines: list[str] = []
    counts: list[int] = []
    links: list[int] = []
    inside: list[bool] = []
    containers: list[int] = []
    around, opened = [("", 0)], dict.fromkeys(_CONTAINERS, 0)
    parts: list[str] = []
    linked = articles = depth = 0
    aside, link = "", False

    def end_line() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            lines.append(text)
            counts.append(0 if aside else len(text))
            links.append(0 if aside else min(linked, len(text)))
            inside.append(articles > 0)
            containers.append(around[-1][1])
        parts.clear()
        linked = 0

    at = 0
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            text = html.unescape(page[at:m.start()])
            parts.append(text)
            linked += len(text) if link else 0
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        closing = m[2] == "/"
        if tag in _LINES:
            end_line()
        elif tag == "br":
            parts.append(" ")
        if tag in _CONTAINERS:
            if not closing:
                around.append((tag, at))
                opened[tag] += 1
            elif opened[tag]:
                last = ""
                while last != tag:
                    last = around.pop()[0]
                    opened[last] -= 1
        if tag == "a":
            link = not closing
        if tag in ("article", "main"):
            # An article inside an aside is a reader's comment or a teaser, unless the aside was never closed.
            if not closing and aside and aside not in ("div", "section", "ul", "ol", "aside", "li"):
                aside = ""
            if not aside:
                articles = max(0, articles + (-1 if closing else 1))
        if aside:
            if tag == aside and tag not in _VOID:
                depth += -1 if closing else 1
                if depth == 0:
                    end_line()
                    aside = ""
        elif not closing and tag not in _VOID and not m[4].rstrip().endswith("/") and _is_aside(tag, m[4], articles > 0):
            end_line()
            aside, depth = tag, 1
    parts.append(html.unescape(page[at:]))
    end_line()
    return lines, np.array(counts, np.int64), np.array(links, np.int64), np.array(inside, bool), np.array(containers, np.int64)


def _without_menus(counts: np.ndarray, links: np.ndarray, containers: np.ndarray) -> np.ndarray:
    """``counts``, but 0 for lines of links with more links than text around them.

    Around a line are the lines of its window in the same container. So a
    linked paragraph stays with the text beside it, and a list of links goes.
    """
    excess = counts - 2 * links
    around = excess.copy()
    for step in range(1, _WINDOW // 2 + 1):
        same = containers[step:] == containers[:-step]
        around[step:] += excess[:-step] * same
        around[:-step] += excess[step:] * same
    return np.where((links >= 0.7 * counts) & (around <= 0), 0, counts)


def main_text(page: str | None) -> str:
    """The page's main text: its lines between the surge and the dive of text, joined by an empty line.

    Text lengths are summed over sliding windows of lines. Where the sum rises
    from nothing is a surge, where it is back at nothing a dive; between them
    lies a stretch. If the page has article elements, only their lines count,
    and all stretches in them belong to the text. Else the longest stretch does;
    neighbours with lines in the same container, between which only asides
    stand, are one. Outside articles, the windows also tell menus from linked
    paragraphs.
    """
    lines, counts, links, inside, containers = page_lines(page or "")
    if not len(lines):
        return ""
    if (counts * inside).any():
        counts = counts * inside
    else:
        counts = _without_menus(counts, links, containers)
    sums = np.convolve(counts, np.ones(_WINDOW, np.int64))
    full = np.concatenate(([0], (sums > 0).astype(np.int8), [0]))
    surges, dives = np.flatnonzero(np.diff(full) == 1), np.flatnonzero(np.diff(full) == -1)
    if not len(surges):
        return ""
    totals = [int(counts[s:d].sum()) for s, d in zip(surges, dives, strict=True)]
    chosen = list(range(len(surges)))
    if not inside.any():
        held = [{containers[i] for i in range(s, min(d, len(lines))) if counts[i]} for s, d in zip(surges, dives, strict=True)]
        joined = [[0]]
        for k in chosen[1:]:
            if held[k - 1].isdisjoint(held[k]):
                joined.append([])
            joined[-1].append(k)
        chosen = max(joined, key=lambda ks: sum(totals[k] for k in ks))
    return "\n\n".join(lines[i] for k in chosen for i in range(surges[k], min(dives[k], len(lines))) if counts[i])


def extract_text(pages: DataFrame) -> DataFrame:
    """Add each page's main text and n_chars, its number of characters; html is left out.

    Null or empty html and pages without main text give an empty text. Columns
    text and n_chars of ``pages`` are replaced.
    """
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in batches:
            yield column.map(main_text, na_action=None).astype(object)

    return pages.drop("text", "n_chars").withColumn("text", extract("html")).withColumn(
        "n_chars", F.length("text").cast("long")).drop("html")
