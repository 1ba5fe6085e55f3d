"""A convolutional text classifier for toxicity, trained on all labelled documents by many tasks at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from copy import deepcopy
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dryspell.llm.hashing import byte_sums, chunks, run_hash, word_bounds
from dryspell.sources.storage import reliable_checkpoint

#: Each task trains a copy of the model on about so many texts, or on more if there would be too many copies to average.
TEXTS_A_COPY, MOST_COPIES = 8000, 64

#: Labelled documents are marked in so many bits (8 MB), however many there are.
_MARKS = 1 << 26

#: Numbers of all tasks are added up in so many parts.
_PARTS = 16

_BUCKETS, _SIZE, _FILTERS, _WIDTHS = 1 << 18, 8, 8, (1, 2, 3)
#: A word is the sum of the embeddings of itself and of its first bytes, which hold the stem.
_STEMS = (4, 5, 6)
_TURNS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word, four each, and each text's first row; three empty rows stand behind each text."""
    data, starts, ends, first = word_bounds([t.lower().encode("utf-8", "replace") for t in texts], _BETWEEN)
    sums = byte_sums(data)
    hashes = [run_hash(sums, starts, ends), *(run_hash(sums, starts, np.minimum(starts + n, ends)) for n in _STEMS)]
    begins = first + 3 * np.arange(len(first))
    rows = np.full((len(starts) + 3 * len(texts), 4), _BUCKETS, np.int32)
    at = np.arange(len(starts)) + 3 * np.repeat(np.arange(len(texts)), np.diff(first))
    for i, h in enumerate(hashes):
        rows[at, i] = (h * _TURNS[i]) >> np.uint64(46)
    return rows, begins


def _parts(texts: list[str]) -> Iterator[list[str]]:
    """Texts in lists of about 256 KB."""
    done = 0
    for part in chunks((t.encode("utf-8", "replace") for t in texts), 1 << 18):
        yield texts[done:done + len(part)]
        done += len(part)


@dataclass
class ToxicityModel:
    """Embeddings, filters and output weights, and a threshold for each language."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    intercept: np.ndarray
    thresholds: dict[str | None, float] = field(default_factory=dict)
    default_threshold: float = 0.5

    def _responses(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = self.embeddings[rows[:, 0]]
        for i in range(1, rows.shape[1]):
            words += self.embeddings[rows[:, i]]
        n = len(words) - 2
        found = [sum(words[k:k + n] @ f[k] for k in range(len(f))) for f in self.filters]
        return words, np.concatenate(found, axis=1) + self.biases

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic, from its strongest response to every filter."""
        rows, begins = features(texts)
        _, found = self._responses(rows)
        spans = np.stack((begins[:-1], begins[1:] - 2), axis=1).ravel()
        most = np.maximum.reduceat(found, spans[:-1] if spans[-1] >= len(found) else spans, axis=0)[::2]
        return 1 / (1 + np.exp(-(np.maximum(most, 0) @ self.output + self.intercept).astype(np.float64)))


def _summed(rows: DataFrame, work: Callable[[Iterator[tuple[list[str], np.ndarray]]], np.ndarray]) -> np.ndarray:
    """Sum over all tasks of the numbers that ``work`` makes of a task's texts and labels, which it gets part by part."""
    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read() -> Iterator[tuple[list[str], np.ndarray]]:
            for batch in (whole.slice(at, 500) for whole in batches for at in range(0, whole.num_rows, 500)):
                labels, done = batch.column(1).to_numpy(), 0
                for part in _parts([t or "" for t in batch.column(0).to_pylist()]):
                    yield part, labels[done:done + len(part)]
                    done += len(part)

        numbers = np.array_split(work(read()).astype(np.float32), _PARTS)
        yield pa.RecordBatch.from_arrays([pa.array(range(_PARTS)), pa.array([x.tobytes() for x in numbers])], names=["part", "numbers"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, numbers in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(numbers.as_py(), np.float32)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array([x.tobytes() for x in sums.values()])], names=["part", "numbers"])

    schema = "part long, numbers binary"
    found = rows.select("text", "toxic").mapInArrow(tell, schema).repartition(_PARTS, "part").mapInArrow(add, schema).collect()
    return np.concatenate([np.frombuffer(r.numbers, np.float32) for r in sorted(found, key=lambda r: r.part)])


def _log_odds(rows: DataFrame, prior: float = 3.0) -> np.ndarray:
    """How much likelier toxic texts are to have each bucket, pulled to 0 where few texts have it."""
    def count(texts: Iterator[tuple[list[str], np.ndarray]]) -> np.ndarray:
        seen = np.zeros((2, _BUCKETS + 2))
        for part, labels in texts:
            found, begins = features(part)
            for start, end, label in zip(begins[:-1], begins[1:], labels, strict=True):
                seen[label, np.unique(found[start:end])] += 1
                seen[label, -1] += 1
        return seen.ravel()

    seen = _summed(rows, count).reshape(2, -1).astype(float)
    sizes, seen = np.maximum(1, seen[:, -1]), seen[:, :-1]
    odds = np.log((seen[1] + prior * sizes[1] / sizes.sum()) / sizes[1]) - np.log((seen[0] + prior * sizes[0] / sizes.sum()) / sizes[0])
    odds[-1] = 0
    return odds


@dataclass
class _Learner:
    """A model in training, with the squares of all slopes so far, by which its steps get smaller."""

    model: ToxicityModel
    seen: np.ndarray
    squares: list[np.ndarray]

    def dense(self) -> list[np.ndarray]:
        return [*self.model.filters, self.model.biases, self.model.output, self.model.intercept]

    def step(self, own: np.ndarray, starts: np.ndarray, sizes: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """Descend the logistic loss of a few texts, given the buckets of their words."""
        model = self.model
        words, found = model._responses(own)
        best = np.stack([s + found[s:s + n - 2].argmax(axis=0) for s, n in zip(starts, sizes, strict=True)])
        pooled = np.maximum(np.take_along_axis(found, best, 0), 0)
        score = 1 / (1 + np.exp(-(pooled @ model.output + model.intercept)))
        wrong = ((score - labels) / len(labels)).astype(np.float32)
        back = wrong[:, None] * model.output * (pooled > 0)
        slopes = []
        for w, f in enumerate(model.filters):
            part, at = back[:, w * _FILTERS:(w + 1) * _FILTERS], best[:, w * _FILTERS:(w + 1) * _FILTERS]
            slope = np.zeros_like(f)
            for k in range(len(f)):
                slope[k] = np.einsum("bf,bfe->ef", part, words[at + k])
                pull = part[:, :, None] * f[k].T[None]
                hit = own[(at + k).ravel()]
                step = np.repeat(pull.reshape(-1, _SIZE), hit.shape[1], axis=0)
                hit = hit.ravel()
                np.add.at(self.seen, hit, (step ** 2).sum(axis=1))
                np.add.at(model.embeddings, hit, -rate * step / np.sqrt(self.seen[hit])[:, None])
            slopes.append(slope)
        model.embeddings[-1] = 0
        for x, slope, square in zip(self.dense(), [*slopes, back.sum(axis=0), wrong @ pooled], self.squares, strict=False):
            square += slope ** 2
            x -= rate * slope / np.sqrt(square)
        model.intercept -= rate * wrong.sum()


def train(rows: DataFrame, epochs: int = 4, seed: int = 1) -> ToxicityModel:
    """Fit the network to all ``rows`` (text, toxic) by stochastic gradient descent on the logistic loss.

    In each epoch every task trains a copy on its own texts, and the copies
    are averaged: an embedding by how much each copy has learnt about it, all
    else by the number of texts. The first coordinate of an embedding starts as
    its bucket's log-odds, so that the filters have something to find from the
    start.
    """
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.05, (_BUCKETS + 1, _SIZE)).astype(np.float32)
    embeddings[:, 0] = _log_odds(rows) / 4
    embeddings[-1] = 0
    filters = [rng.normal(0, 0.1, (w, _SIZE, _FILTERS)).astype(np.float32) for w in _WIDTHS]
    for f in filters:
        f[:, 0] += 1 / len(f)
    total = _FILTERS * len(_WIDTHS)
    model = ToxicityModel(embeddings, filters, np.full(total, -0.5, np.float32), np.full(total, 2 / total, np.float32), np.full(1, -2, np.float32))
    learner = _Learner(model, np.full(_BUCKETS + 1, 1e-1, np.float32), [np.full_like(x, 1e-3) for x in (*filters, model.biases, model.output)])
    for epoch in range(epochs):
        shared = rows.sparkSession.sparkContext.broadcast(learner)

        def learn(texts: Iterator[tuple[list[str], np.ndarray]], shared: Broadcast = shared, rate: float = 0.05 / (1 + epoch)) -> np.ndarray:
            own, n = deepcopy(shared.value), 0
            for part, labels in texts:
                found, begins = features(part)
                for batch in np.array_split(np.arange(len(part)), max(1, len(part) // 32)):
                    first, sizes = begins[batch[0]], begins[batch + 1] - begins[batch]
                    own.step(found[first:begins[batch[-1] + 1]], begins[batch] - first, sizes, labels[batch], rate)
                n += len(part)
            gain = own.seen - shared.value.seen
            table = np.column_stack((own.model.embeddings, own.seen, np.ones_like(gain))) * gain[:, None]
            return np.concatenate([table.ravel(), *(n * x.ravel() for x in (*own.dense(), *own.squares)), [n]])

        sums = _summed(rows, learn)
        table, rest = np.split(sums, [(_BUCKETS + 1) * (_SIZE + 2)])
        table = table.reshape(_BUCKETS + 1, -1)
        learnt = table[:, -1] > 0
        means = table[learnt, :-1] / table[learnt, -1:]
        learner.model.embeddings[learnt], learner.seen[learnt] = means[:, :-1], means[:, -1]
        at = 0
        for x in (*learner.dense(), *learner.squares):
            x[...] = rest[at:at + x.size].reshape(x.shape) / rest[-1]
            at += x.size
        shared.unpersist()
    return model


def _threshold(levels: pd.DataFrame) -> float:
    """Middle of the thresholds with the best F1, from the number of texts (n) and of toxic ones at each score."""
    levels = levels.groupby("score")[["n", "toxic"]].sum().sort_index(ascending=False)
    scores, hits = levels.index.to_numpy(float), levels["toxic"].to_numpy(float).cumsum()
    f1 = 2 * hits / (levels["n"].to_numpy(float).cumsum() + hits[-1])
    best = int(f1.argmax())
    low = scores[best + 1] if best + 1 < len(scores) else 0.0
    return float((scores[best] + low) / 2)


def _scores(model: ToxicityModel, texts: list[str]) -> np.ndarray:
    parts = [model.score(part) for part in _parts(texts)]
    return np.concatenate(parts) if parts else np.empty(0)


def _judge(spark: SparkSession, model: ToxicityModel) -> Callable[[str], Column]:
    """A function of a column of texts: the model's score."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(_scores(shared.value, texts.fillna("").tolist()))

    return judge


def _likely_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without most of those whose doc_id is not in ``ids``, found without a shuffle of their texts.

    Each id marks one bit of a table of a fixed size. A document stays if its
    bit is marked, by its own id or by another one.
    """
    bit = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(_MARKS))
    marks = ids.select(bit.alias("_bit")).groupBy(F.bitmap_bucket_number("_bit").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_marks"))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_marks", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return docs.join(F.broadcast(marks), (F.bitmap_bucket_number(bit) == F.col("_bucket")) & (F.getbit(byte, (place % 8).cast("int")) == 1), "left_semi")


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from all labelled documents.

    ``labels`` has doc_id and toxic (0 or 1; others are ignored). A fifth of
    the documents, chosen by a hash of their id, is held back to set each
    language's threshold; a language with under ten toxic texts there takes
    that of all together. Without labels of both kinds every text scores 0.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        empty = np.zeros((_BUCKETS + 1, _SIZE), np.float32)
        total = _FILTERS * len(_WIDTHS)
        return ToxicityModel(empty, [np.zeros((w, _SIZE, _FILTERS), np.float32) for w in _WIDTHS], np.zeros(total, np.float32), np.zeros(total, np.float32), np.full(1, -40, np.float32))
    tasks = min(MOST_COPIES, 1 + sum(counts.values()) // TEXTS_A_COPY)
    # Only texts with a label are shuffled, and only once: the join leaves them dealt out at random, a partition for each copy.
    texts = _likely_among(docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang")), known)
    rows = reliable_checkpoint(
        texts.repartition(tasks, "doc_id").join(known.repartition(tasks, "doc_id"), "doc_id")
        .coalesce(tasks).sortWithinPartitions(F.xxhash64(F.lit("order"), "doc_id"), "doc_id")
        .withColumn("held", F.pmod(F.xxhash64(F.lit("held"), "doc_id"), F.lit(5)) == 0))
    model = train(rows.where("not held"))
    judge = _judge(docs.sparkSession, model)
    levels = (rows.where("held").select("lang", "toxic", F.round(judge("text"), 3).alias("score"))
              .groupBy("lang", "score").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).toPandas())
    if levels["toxic"].any():
        model.default_threshold = _threshold(levels)
        for name, own in levels.groupby("lang"):
            if own["toxic"].sum() >= 10:
                model.thresholds[str(name)] = _threshold(own)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add score (0 to 1, from the whole text alone) and toxic (at its language's threshold) to every document.

    Null texts count as empty. Columns of those names in ``docs`` are replaced.
    """
    judge = _judge(docs.sparkSession, model)
    threshold = F.lit(model.default_threshold)
    for name, own in model.thresholds.items():
        threshold = F.when(F.coalesce("lang", F.lit("")) == name, own).otherwise(threshold)
    return docs.drop("score", "toxic").withColumn("score", judge("text")).withColumn("toxic", F.col("score") >= threshold)
