"""Whitening of embeddings: centred, decorrelated and scaled to unit variance.

Covariances come from variances alone. For two dimensions a and b,
``2 cov(a, b) = var(a + b) - var(a) - var(b)``, so every task only sums squares,
of each dimension and of the sum of each pair of dimensions. Entries are
rounded to whole numbers first and shifted by a whole number near the mean,
which keeps all sums exact: neither the order of the rows nor a mean far from 0
costs a digit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Entries are kept to 1/64.
STEPS = 64
#: Whole numbers that stand for entries start here.
ORIGIN = 1_000_000
#: Entries beyond this size count as this size.
LARGEST = float(1 << 40)


@dataclass(frozen=True)
class Whitener:
    """What a table of vectors has in common; all arrays go by dimension."""

    n: int
    #: Sums of the whole numbers, and the whole number next to each mean.
    sums: list[int]
    centre: np.ndarray
    #: Directions (columns) by falling variance, and their variances; the covariance of all dimensions.
    directions: np.ndarray
    variances: np.ndarray
    covariance: np.ndarray

    @property
    def projection(self) -> np.ndarray:
        """Turns centred vectors into whitened ones; directions without spread give NaN."""
        least = self.covariance.trace() * len(self.centre) * np.finfo(float).eps
        return self.directions / np.sqrt(np.where(self.variances > least, self.variances, np.nan))

    @property
    def explained(self) -> np.ndarray:
        """Each direction's share of the whole variance; NaN if all vectors are equal."""
        whole = self.covariance.trace()
        return self.variances / (whole if whole > 0 else np.nan)

    @property
    def identity_error(self) -> float:
        """How far the whitened vectors' covariance is from the identity, at most; 0 if no direction has any spread."""
        use = self.projection[:, ~np.isnan(self.projection).any(axis=0)]
        return float(np.abs(use.T @ self.covariance @ use - np.eye(use.shape[1])).max(initial=0.0))


def is_complete(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _whole(column: pa.Array) -> np.ndarray:
    """Complete vectors of one length as rows of whole numbers."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    steps = np.floor(STEPS * np.clip(flat, -LARGEST / STEPS, LARGEST / STEPS))
    return steps.astype(np.int64).reshape(len(column), -1) + ORIGIN


def _exact(values: np.ndarray) -> np.ndarray:
    """The same numbers, in a form whose squares can be summed over a batch without overflow."""
    return values if np.abs(values).max(initial=0) < 1 << 20 else values.astype(object)


def _entries(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    exact = pa.array([Decimal(int(v)) for v in values], pa.decimal128(38, 0))
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), exact], names=["key", "value"])


def _total(parts: DataFrame) -> dict[int, int]:
    """Sums by key; there are as many keys as dimensions, or pairs of them."""
    return {r.key: int(r.value) for r in parts.groupBy("key").agg(F.sum("value").alias("value")).collect()}


def fit_whitener(vectors: DataFrame, column: str = "embedding", most: int = 32) -> Whitener:
    """Learn the ``most`` directions of largest variance from all vectors of one length, whose entries are finite."""
    vectors = vectors.select(column)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                total = _whole(batch.column(0)).sum(axis=0)
                yield _entries(np.arange(-1, len(total)), np.concatenate(([batch.num_rows], total)))

    found = _total(vectors.mapInArrow(sums, "key long, value decimal(38,0)"))
    n, size = found.pop(-1, 0), len(found)
    if not n:
        return Whitener(0, [], np.empty(0, np.int64), np.empty((0, 0)), np.empty(0), np.empty((0, 0)))
    whole = [found[i] for i in range(size)]
    centre = np.array([(2 * s + n) // (2 * n) for s in whole], dtype=np.int64)

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                x = _exact(_whole(batch.column(0).slice(at, 4096)) - centre)
                pairs = [np.square(x[:, i + 1:] + x[:, i:i + 1]).sum(axis=0) for i in range(size)]
                total = total + np.concatenate([np.square(x).sum(axis=0), *pairs]).astype(object)
        if not np.isscalar(total):
            yield _entries(np.arange(len(total)), total)

    found = _total(vectors.mapInArrow(squares, "key long, value decimal(38,0)"))
    rest = [s - n * int(c) for s, c in zip(whole, centre, strict=True)]
    # n * n times the variance of each dimension, then of each pair's sum.
    single = [n * found[i] - rest[i] ** 2 for i in range(size)]
    covariance, key = np.diag([v / n**2 for v in single]), size
    for i in range(size):
        for j in range(i + 1, size):
            both = n * found[key] - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = (both - single[i] - single[j]) / (2 * n**2)
            key += 1
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = np.maximum(variances[::-1][:most], 0.0), directions[:, ::-1][:, :most]
    signs = np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(directions.shape[1])])
    return Whitener(n, whole, centre, directions * signs, variances, covariance)


def whiten(vectors: DataFrame, column: str = "embedding", most: int = 32) -> tuple[DataFrame, Whitener]:
    """Centre, decorrelate and scale all complete vectors.

    Rows are left out if their vector is null or empty or holds a null, NaN or
    infinity, or if it has another length than most vectors have (of equally
    frequent lengths, the longest counts). Repeated rows count each. Returns the
    other rows with two more columns, and what was learnt from them: deviation
    (exact squared distance from the mean, times n squared, where entries count
    in steps of 1/64) and whitened (an array with one value for each of the
    ``most`` directions of largest variance, null where the vectors have no
    spread at all). Columns of these names are replaced.
    """
    vectors = vectors.drop("deviation", "whitened").where(is_complete(F.col(column)))
    length = vectors.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    vectors = vectors.where(F.size(column) == (length["size"] if length else 0))
    model = fit_whitener(vectors, column, most)
    n, centre, projection = model.n, model.centre, model.projection
    # What the sums have beyond n times the centre; below n, so products with it fit 64 bits for 2 ** 36 vectors.
    rest = np.array([s - n * int(c) for s, c in zip(model.sums, centre, strict=True)], dtype=np.int64)
    fixed = sum(int(r) ** 2 for r in rest)
    schema = T.StructType([*vectors.schema, T.StructField("deviation", T.DecimalType(38, 0)),
                           T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    at = vectors.columns.index(column)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _exact(_whole(batch.column(at)) - centre)
            far = n * n * np.square(x).sum(axis=1).astype(object) - 2 * n * (x @ rest).astype(object) + fixed
            white = ((x - rest / n).astype(np.float64) @ projection).ravel()
            ends = pa.array(np.arange(batch.num_rows + 1) * projection.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([Decimal(v) for v in far], pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(ends, pa.array(white, from_pandas=True))], names=schema.names)

    return vectors.mapInArrow(apply, schema), model
