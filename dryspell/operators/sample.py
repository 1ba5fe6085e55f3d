"""Seeded sampling and pagination.

Samples rank rows by a seeded 64-bit hash of their content and keep the
lowest ranks. ``orderBy(hash).limit(n)`` runs as a per-partition top-n
followed by one small merge, and a per-stratum quota given as a literal lets
Spark cut every partition to the quota before the shuffle (window group
limit), so a hot stratum costs no more than the quota.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def row_hash(df: DataFrame, seed: int) -> Column:
    """Seeded hash of all of a row's columns (equal rows hash equally, and are interchangeable)."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])


def sample_exact(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, the same for the same seed and input."""
    cols = df.columns
    return df.withColumn("_h", row_hash(df, seed)).orderBy("_h", *cols).limit(n).select(*cols)


def strata_count(df: DataFrame, stratum: Column) -> int:
    """Number of distinct strata (NULL a stratum of its own)."""
    return df.select(stratum.alias("_s")).distinct().count()


def sample_quota(df: DataFrame, stratum: Column, quota: int, seed: int = 42) -> DataFrame:
    """From each stratum exactly ``min(quota, its rows)`` rows, seeded."""
    cols = df.columns
    w = Window.partitionBy(stratum).orderBy("_h", *cols)
    return (
        df.withColumn("_h", row_hash(df, seed))
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= quota)
        .select(*cols)
    )


def sample_stratified(df: DataFrame, stratum: Column, n: int, seed: int = 42) -> DataFrame:
    """Equal quota ``max(1, n // strata)`` from every stratum."""
    quota = max(1, n // max(1, strata_count(df, stratum)))
    return sample_quota(df, stratum, quota, seed)


def paginate(df: DataFrame, order, page: int, size: int = 100) -> DataFrame:
    """Rows of 1-based ``page`` of ``size`` in ``order``, with ``total_rows`` and ``total_pages``.

    The offset is a sort plus ``offset``/``limit``; the totals are one scalar
    count folded into every row.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size must be positive")
    total = df.select(F.count("*")).scalar()
    cols = df.columns
    out = df.orderBy(*order).offset((page - 1) * size).limit(size)
    return out.select(
        *cols,
        total.cast("bigint").alias("total_rows"),
        F.ceil(total / F.lit(size)).cast("bigint").alias("total_pages"),
    )
