"""Key handling: NULL-safe joins and one-row-per-key reductions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL; the key columns appear once, from the left."""
    r = right
    renamed = {}
    for k in keys:
        renamed[k] = f"__r_{k}"
        r = r.withColumnRenamed(k, renamed[k])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[renamed[k]]) for k in keys])
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    if how in ("full", "outer", "full_outer", "fullouter", "right", "right_outer"):
        for k in keys:
            out = out.withColumn(k, F.coalesce(left[k], F.col(renamed[k])))
    return out.drop(*renamed.values())


def latest_per_key(df: DataFrame, keys, order_cols, columns) -> DataFrame:
    """One row per key (NULL keys grouped together): the row with the smallest ``order_cols``.

    A ``min(struct(order..., columns...))`` hash aggregate, so the reduction
    is partial before the shuffle and a repeated key costs one small group.
    """
    order_names = [f"__o{i}" for i in range(len(order_cols))]
    s = F.struct(*[c.alias(n) for c, n in zip(order_cols, order_names)], *[F.col(c).alias(c) for c in columns])
    best = df.groupBy(*keys).agg(F.min(s).alias("__best"))
    return best.select(*[F.col("__best")[c].alias(c) for c in columns])
