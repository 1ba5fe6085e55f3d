"""Probabilities that Spark has no function for, computed on Arrow batches."""

from __future__ import annotations

from math import lgamma
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_NORMAL = NormalDist()

#: From this shape on the gamma distribution's cube root counts as normal; the error is below 1e-6.
_NEARLY_NORMAL = 10_000.0


def gamma_cdf(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Share of a gamma distribution with that shape and scale 1 at or below each positive x."""
    out = np.ones(len(x))
    wide = shape > _NEARLY_NORMAL
    if wide.any():
        a = shape[wide]
        z = (np.cbrt(x[wide] / a) - 1 + 1 / (9 * a)) * np.sqrt(9 * a)
        out[wide] = np.fromiter(map(_NORMAL.cdf, z), float, len(z))
    # What lies above x is less than exp(-tail); beyond 40 it is nothing to a double.
    tail = x - shape - shape * np.log(x / shape)
    rest = ~wide & ~((x > shape) & (tail > 40))
    a, x = shape[rest], x[rest]
    term = np.exp(a * np.log(x) - x - np.fromiter((lgamma(s + 1) for s in a), float, len(a)))
    total, n = term.copy(), a.copy()
    while (term > 1e-17 * total).any():
        n += 1
        term = term * x / n
        total += term
    out[rest] = np.minimum(total, 1)
    return out


@F.pandas_udf(DoubleType())
def standardized(total: pd.Series, dry: pd.Series, mean: pd.Series, log_mean: pd.Series, limit: pd.Series) -> pd.Series:
    """Standard normal quantile of ``total`` in a mix of zeros (their share is ``dry``) and a gamma distribution.

    The distribution has the given mean and mean logarithm. Results stay within
    ``limit`` either way. They are null where an argument is.
    """
    columns = np.column_stack([c.to_numpy(float) for c in (total, dry, mean, log_mean, limit)])
    known = ~np.isnan(columns).any(axis=1)
    total, dry, mean, log_mean, limit = columns[known].T
    share, wet = dry.copy(), total > 0
    spread = np.maximum(np.log(mean[wet]) - log_mean[wet], 1e-12)
    shape = (1 + np.sqrt(1 + 4 * spread / 3)) / (4 * spread)
    share[wet] += (1 - dry[wet]) * gamma_cdf(shape, total[wet] * shape / mean[wet])
    inside = np.clip(share, 1e-300, 1 - 1e-16)
    out = np.full(len(known), np.nan)
    out[known] = np.clip(np.fromiter(map(_NORMAL.inv_cdf, inside), float, len(inside)), -limit, limit)
    return pd.Series(out).astype(object).where(known, None)
