"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Fixed rules find what is written in full. A skip-chain conditional random field
then finds what the rules miss: a card number with a wrong digit, a phone number
without its prefix, an address with "(at)". Such a mention says little by itself,
so it is linked with similar ones anywhere in the document, and messages are
passed along these links and between neighbours until every mention's label
agrees with what is known. Mentions found by the rules keep their labels.

Text without a digit, ``@`` or ``(at)`` is never labelled.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match can only start where a run of digits starts, so long runs are read once.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: What may be meant as a number or an address, however it is written.
#: Groups of up to six digits belong together, longer ones stand alone.
_NUMBER = re.compile(r"\+?\(?[0-9]{1,6}(?![0-9])(?:[-.()/\x20]{1,2}[0-9]{1,6}(?![0-9]))*|\+?[0-9]+")
_AT = re.compile(r"\x20?(?:@|[\[(]\x20?at\x20?[\])])\x20?([A-Za-z0-9-]+(?:(?:\.|\x20?[\[(]\x20?dot\x20?[\])]\x20?)[A-Za-z0-9-]+)*)")
_NOT_DIGIT = re.compile(r"[^0-9]+")


class Mention(NamedTuple):
    start: int
    end: int
    #: Number of its kind, from 1; 0 if no rule knows it.
    kind: int
    text: str
    #: Whether a letter stands right before or behind it.
    glued: bool = False
    #: Whether the rules found it in the text itself.
    plain: bool = True


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _addresses(text: str, pattern: re.Pattern, kind: int) -> Iterator[Mention]:
    """Runs of address characters before each match of ``pattern``, together with the match."""
    end = seen = 0
    for m in pattern.finditer(text):
        # A run holds no @, so each part of the text is looked at once.
        low, seen = max(end, seen), m.start() + 1
        before = text[low:m.start()]
        size = len(before) - len(before.rstrip(_LOCAL))
        if size:
            end = m.end()
            yield Mention(m.start() - size, end, kind, text[m.start() - size:end])


def known(text: str) -> list[Mention]:
    """What the rules find, by start and kind."""
    found = list(_addresses(text, _DOMAIN, 1)) if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.groups()):
            found.append(Mention(*m.span(), 2, m[0]))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0]) if m.end() - m.start() >= 12 else ""
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(Mention(*m.span(), 3, m[0]))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(Mention(*m.span(), 4, m[0]))
    return sorted(found, key=lambda m: (m.start, m.kind))


def mentions(text: str) -> list[Mention]:
    """What the rules find, and between these all that may be meant as a number or an address, by place.

    Two numbers side by side may fail a rule that each of them passes. So the
    rules are also applied to every other mention by itself.
    """
    found, at = known(text), 0
    out = list(found)
    for start, end in [*((m.start, m.end) for m in found), (len(text), len(text))]:
        if start > at:
            gap, taken = text[at:start], 0
            others = list(_addresses(gap, _AT, 0)) if any(c in gap for c in "@([") else []
            for m in [*others, Mention(len(gap), len(gap), 0, "")]:
                others.extend(Mention(*n.span(), 0, n[0]) for n in _NUMBER.finditer(gap, taken, m.start))
                taken = m.end
            for m in others:
                a, b = at + m.start, at + m.end
                glued = text[a - 1:a].isalnum() or text[b:b + 1].isalnum()
                alone = [] if glued else [k.kind for k in known(m.text) if k.text == m.text]
                out.append(Mention(a, b, alone[0] if alone else 0, m.text, glued, False))
        at = max(at, end)
    return sorted(out)


#: Lengths of numbers at which their meaning may change.
_DIGITS = (4, 7, 9, 12, 16, 20)


def _features(m: Mention) -> list[float]:
    """How a mention is written: always 1, number of digits, letters and marks."""
    digits = _NOT_DIGIT.sub("", m.text)
    address = "@" in m.text or "at" in m.text
    size = [float(len(digits) >= n and not address) for n in _DIGITS]
    return [1.0, *size, float(address), float(m.glued), float(m.text.startswith("+")), float("(" in m.text),
            float("-" in m.text), float(m.text.count(".") == 3)]


_WIDTH = len(_features(Mention(0, 0, 0, "")))


def _keys(m: Mention) -> Iterator[tuple[int, str]]:
    """What makes mentions alike: 0 for all characters that count, 1 for a part of them."""
    address = _AT.search(m.text)
    if address:
        name, host = m.text[:address.start()].lower(), re.sub(r"[^a-z0-9-]+(?:dot[^a-z0-9-]+)?", ".", address[1].lower())
        yield 0, f"{name}@{host}"
        yield 1, f"{name}@"
        return
    digits = _NOT_DIGIT.sub("", m.text)
    if len(digits) >= 7:
        yield 0, digits
        yield 1, f"{digits[:7]}..."
        yield 1, f"...{digits[-7:]}"


class Graph(NamedTuple):
    """The mentions of some documents: features, known labels (0 if free), and links as (mention, mention, type).

    Types: 0 neighbours in the text, 1 equal mentions, 2 partly equal ones.
    """

    features: np.ndarray
    kinds: np.ndarray
    links: np.ndarray


def build_graph(documents: list[list[Mention]]) -> Graph:
    """Link every mention with the next one, and with the next one like it, however far away."""
    features, kinds, links = [], [], {}
    for found in documents:
        first, last = len(kinds), {}
        for i, m in enumerate(found, first):
            if i > first:
                links[i - 1, i, 0] = None
            for part, key in _keys(m):
                before = last.get((part, key))
                if before is not None and (before, i, 1) not in links:
                    links[before, i, 1 + part] = None
                last[part, key] = i
        features.extend(map(_features, found))
        kinds.extend(m.kind for m in found)
    return Graph(np.array(features).reshape(-1, _WIDTH), np.array(kinds, np.int64), np.array(list(links), np.int64).reshape(-1, 3))


_LABELS = 1 + len(KINDS)


@dataclass(frozen=True)
class Field:
    """Weights of the random field: features (by feature and label), and links of each type (by both ends' labels)."""

    features: np.ndarray
    links: np.ndarray


def label(graph: Graph, field: Field, close: float = 1e-4, most: int = 1000) -> np.ndarray:
    """How likely each mention has each label, by messages along the links.

    Messages are passed until none changes by more than ``close``, or ``most``
    times if they go on circling. Without loops, the result is exact.
    """
    own = graph.features @ field.features
    known = np.flatnonzero(graph.kinds)
    own[known] = -1e3
    own[known, graph.kinds[known]] = 0.0
    a, b, kind = graph.links.T
    source, target, weights = np.concatenate((a, b)), np.concatenate((b, a)), field.links[np.concatenate((kind, kind))]
    back = np.roll(np.arange(len(source)), len(a))
    messages = np.zeros((len(source), _LABELS))
    for _ in range(most):
        total = own.copy()
        np.add.at(total, target, messages)
        sent = (total[source] - messages[back])[:, :, None] + weights
        top = sent.max(axis=1, keepdims=True)
        sent = np.log(np.exp(sent - top).sum(axis=1)) + top[:, 0]
        sent -= sent.mean(axis=1, keepdims=True)
        change = np.abs(sent - messages).max(initial=0.0)
        messages = (messages + sent) / 2
        if change < close:
            break
    total = own.copy()
    np.add.at(total, target, messages)
    total = np.exp(total - total.max(axis=1, keepdims=True))
    return total / total.sum(axis=1, keepdims=True)


def learn(graph: Graph, truth: np.ndarray, steps: int = 3000, rate: float = 1.0, decay: float = 1e-3) -> Field:
    """Fit a field to mentions with known labels, by pseudo-likelihood.

    That is the chance of each free mention's label, given those of its
    neighbours; its logarithm has a single maximum.
    """
    features, links = np.zeros((_WIDTH, _LABELS)), np.zeros((3, _LABELS, _LABELS))
    free = np.flatnonzero(graph.kinds == 0)
    if not len(free):
        return Field(features, links)
    around = np.zeros((3, len(truth), _LABELS))
    for a, b, kind in graph.links:
        around[kind, a, truth[b]] += 1
        around[kind, b, truth[a]] += 1
    x, around, wanted = graph.features[free], around[:, free], np.eye(_LABELS)[truth[free]]
    for _ in range(steps):
        score = x @ features + sum(around[k] @ links[k] for k in range(3))
        chance = np.exp(score - score.max(axis=1, keepdims=True))
        missing = (wanted - chance / chance.sum(axis=1, keepdims=True)) / len(free)
        features += rate * (x.T @ missing - decay * features)
        for k in range(3):
            step = around[k].T @ missing
            # Neighbours influence each other by any pair of labels. Similar mentions only do so by having the same one,
            # and all kinds alike.
            same = np.diag(step)
            step = (step + step.T) / 2 if k == 0 else np.diag([same[0], *np.full(len(KINDS), same[1:].mean())])
            links[k] += rate * (step - decay * links[k])
    return Field(features, links)


def damage(m: Mention, rng: np.random.Generator) -> str:
    """A mention as it may be written carelessly: a wrong or missing digit, other marks, no prefix."""
    text = m.text
    if m.kind == 1:
        name, host = text.split("@")
        return [f"{name} (at) {host}", f"{name}[at]{host.replace('.', ' [dot] ')}", f"{name}@{host.split('.')[0]}"][rng.integers(3)]
    digits = [i for i, c in enumerate(text) if c.isdigit()]
    at, how = digits[rng.integers(len(digits))], rng.integers(3)
    if how == 0:
        return text[:at] + str((int(text[at]) + rng.integers(1, 10)) % 10) + text[at + 1:]
    if how == 1:
        return text[:at] + text[at + 1:]
    if m.kind == 4:
        return text[digits[-10 if len(digits) > 10 else -7]:]
    return "-".join(text[i:i + 4] for i in range(0, len(text), 4)) if m.kind == 3 else text.replace(".", "-")


def fit_field(documents: list[list[Mention]], seed: int = 3) -> Field:
    """Learn from documents in which the rules found something.

    Each gets damaged copies of two of its own known mentions, which have their
    kind, and up to three of one from another document, which have none: a
    number that fails the rules, however often, is personal data only if the
    document supports it.
    """
    rng = np.random.default_rng(seed)
    rows, truth, others = [], [], []
    for found in documents:
        own = [m for m in found if m.kind]
        if not own:
            continue
        added = [(damage(own[i], rng), own[i].kind) for i in rng.integers(len(own), size=2)]
        if others:
            added += [(damage(others[rng.integers(len(others))], rng), 0)] * rng.integers(1, 4)
        row = [(m, m.kind) for m in found]
        for text, kind in added:
            if not known(text):
                row.insert(rng.integers(len(row) + 1), (Mention(0, 0, 0, text), kind))
        rows.append([m for m, _ in row])
        truth.extend(kind for _, kind in row)
        others.extend(own)
    return learn(build_graph(rows), np.array(truth, np.int64))


_FOUND = "found array<struct<start: long, end: long, kind: long, text: string, glued: boolean, plain: boolean>>"


def learn_field(docs: DataFrame, most: int = 2000, longest: int = 20_000) -> Field:
    """Fit a field to the mentions of at most ``most`` random documents of up to ``longest`` characters.

    Equal texts count once. The documents are those with the lowest hashes, so each task passes on hashes only.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [mentions(x.as_py())[:200] for x in batch.column(0)]
            rows = [[m._asdict() for m in ms] for ms in found if any(m.kind for m in ms)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.struct(
                [("start", pa.int64()), ("end", pa.int64()), ("kind", pa.int64()), ("text", pa.string()), ("glued", pa.bool_()), ("plain", pa.bool_())])))], names=["found"])

    some = docs.where(F.length("text") <= longest).where(F.col("text").rlike(r"@|[0-9]{7}|[0-9]\.[0-9]+\.[0-9]|\+[0-9]"))
    some = some.select("text", F.xxhash64("text").alias("hash"))
    last = some.select("hash").distinct().orderBy("hash").limit(most).agg(F.max("hash")).first()[0]
    chosen = some.where(F.col("hash") <= F.lit(last)).dropDuplicates(["hash"]).orderBy("hash").select("text")
    found = chosen.mapInArrow(find, _FOUND).collect()
    return fit_field([[Mention(*m) for m in r.found] for r in found])


def _listed(spans: list[tuple[int, int, int]]) -> str:
    """Spans as kind:start:end, by start and kind."""
    return ",".join(f"{KINDS[k - 1]}:{a}:{b}" for a, k, b in sorted(spans))


def find_personal(docs: DataFrame, field: Field) -> DataFrame:
    """Find personal data in every whole text.

    Adds n_email, n_ip, n_card and n_phone (what the rules found), base_sha256
    (of the list of these) and spans (the list of all that was found). A list
    has kind:start:end for each, by start and kind, joined by commas; places are
    code points and the end is exclusive. Columns of those names are replaced.
    Null texts have none. Repeated rows each get the same result.
    """
    added = [*(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    docs = docs.drop(*added)
    schema = T.StructType([*docs.schema, *(T.StructField(c, T.LongType()) for c in added[:4]),
                           *(T.StructField(c, T.StringType()) for c in added[4:])])
    at = docs.columns.index("text")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                found = [mentions(x.as_py() or "") for x in batch.column(at)]
                chance, first = label(build_graph(found), field), 0
                counts, digests, spans = [], [], []
                for ms in found:
                    base = [(m.start, m.kind, m.end) for m in ms if m.kind and m.plain]
                    likely = chance[first:first + len(ms)]
                    more = [(m.start, int(p.argmax()), m.end) for m, p in zip(ms, likely, strict=True)
                            if not (m.kind and m.plain) and p[1:].max() > 0.5]
                    first += len(ms)
                    counts.append([sum(k == kind for _, k, _ in base) for kind in range(1, _LABELS)])
                    digests.append(hashlib.sha256(_listed(base).encode()).hexdigest())
                    spans.append(_listed(base + more))
                counts = [pa.array(c, pa.int64()) for c in zip(*counts, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *counts, pa.array(digests), pa.array(spans)], names=schema.names)

    return docs.mapInArrow(find, schema)
