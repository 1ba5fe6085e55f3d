"""Series downsampling for charts: Largest-Triangle-Three-Buckets and min-max runs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dryspell.operators.sizing import broadcast_if_small
from dryspell.sources.storage import reliable_checkpoint


def lttb_indices(x: np.ndarray, y: np.ndarray, threshold: int) -> np.ndarray:
    """Positions kept by Largest-Triangle-Three-Buckets (first and last always kept).

    Bucket i (0..threshold-3) holds positions floor(i*w)+1 up to, not
    including, floor((i+1)*w)+1 with w = (n-2)/(threshold-2). From each
    bucket the first point with the largest triangle against the previous
    pick and the mean of the next bucket (the last point for the last bucket).
    """
    n = len(x)
    if threshold >= n or threshold < 3:
        return np.arange(n)
    w = (n - 2) / (threshold - 2)
    starts = np.floor(np.arange(threshold - 1) * w).astype(np.int64) + 1
    starts[-1] = n - 1
    keep = np.empty(threshold, dtype=np.int64)
    keep[0] = 0
    a = 0
    for i in range(threshold - 2):
        lo, hi = starts[i], starts[i + 1]
        if i + 1 < threshold - 2:
            nlo, nhi = starts[i + 1], starts[i + 2]
            cx, cy = x[nlo:nhi].mean(), y[nlo:nhi].mean()
        else:
            cx, cy = x[n - 1], y[n - 1]
        ax, ay = x[a], y[a]
        area = np.abs((ax - cx) * (y[lo:hi] - ay) - (ax - x[lo:hi]) * (cy - ay))
        a = lo + int(np.argmax(area))
        keep[i + 1] = a
    keep[-1] = n - 1
    return keep


def series_positions(df: DataFrame, by: str, order) -> DataFrame:
    """Add ``pos`` (0-based position in ``order`` within each ``by`` group) and ``_n`` (group size).

    No window spans a whole group: rows are range-partitioned and sorted by
    (group, order), so a hot group is split over many tasks; each row gets
    its index inside its partition, and a small table of per-partition
    counts gives every (group, partition) its offset. The sorted, indexed
    rows are checkpointed to the shared checkpoint folder once, so the count
    and the final pass see the same partitioning (and survive lost executors).
    """
    ordered = df.repartitionByRange(F.col(by), *order).sortWithinPartitions(F.col(by), *order)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_li", F.monotonically_increasing_id())
    tagged = reliable_checkpoint(tagged)
    counts = tagged.groupBy(by, "_pid").agg(F.count("*").alias("_c"), F.min("_li").alias("_m"))
    before = Window.partitionBy(by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0))).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(by))
    )
    out = tagged.join(broadcast_if_small(offsets.select(by, "_pid", "_off", "_m", "_n")), [by, "_pid"])
    return out.withColumn("pos", (F.col("_off") + F.col("_li") - F.col("_m")).cast("bigint")).drop(
        "_pid", "_li", "_off", "_m"
    )


def minmax_runs(df: DataFrame, by: str, order, value: str, buckets: int) -> DataFrame:
    """First minimum and first maximum of each of ``buckets`` runs of ``n // buckets`` rows per group.

    The last run also takes the remainder; a series of at most ``2 * buckets``
    points passes through. ``pos`` is the 0-based position in the series.
    Positions come from :func:`series_positions`; the per-run picks are
    ``min(struct)`` aggregates, so no task ever holds a whole series.
    """
    pos = series_positions(df, by, order)
    size = F.floor(F.col("_n") / buckets)
    pos = pos.withColumn("_run", F.when(F.col("_n") <= 2 * buckets, F.col("pos")).otherwise(
        F.least(F.floor(F.col("pos") / size), F.lit(buckets - 1))
    ))
    rest = [c for c in df.columns if c not in (by, value)]
    lo = F.min(F.struct(F.col(value), F.col("pos"), *[F.col(c) for c in rest])).alias("_lo")
    hi = F.min(F.struct((-F.col(value)).alias("_neg"), F.col("pos"), F.col(value), *[F.col(c) for c in rest])).alias("_hi")
    picks = pos.groupBy(by, "_run").agg(lo, hi)
    lo_rows = picks.select(by, "_lo.pos", F.col(f"_lo.{value}").alias(value), *[F.col(f"_lo.{c}").alias(c) for c in rest])
    hi_rows = picks.select(by, "_hi.pos", F.col(f"_hi.{value}").alias(value), *[F.col(f"_hi.{c}").alias(c) for c in rest])
    return lo_rows.unionByName(hi_rows).dropDuplicates([by, "pos"])


# ---------------------------------------------------------------- LTTB


def hull_corners(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Indices of the corners of the convex hull, each repeated point once (its first index).

    A linear function is largest at a corner. If it is so along a whole edge,
    the edge's first point in the order of x and y is a corner too. So points
    inside an edge, as flat and evenly rising stretches have them in any
    number, are never needed.
    """
    points, first = np.unique(np.column_stack([x, y]), axis=0, return_index=True)
    if len(points) <= 2:
        return np.sort(first)
    # Points that lie straight between their neighbours go first, all at once.
    step = np.diff(points, axis=0)
    bend = step[1:, 0] * step[:-1, 1] != step[:-1, 0] * step[1:, 1]
    kept = np.flatnonzero(np.concatenate(([True], bend, [True])))

    def chain(order):
        hull: list[int] = []
        for i in order:
            px, py = points[i]
            while len(hull) >= 2:
                (ax, ay), (bx, by) = points[hull[-2]], points[hull[-1]]
                if (bx - ax) * (py - ay) - (by - ay) * (px - ax) > 0:
                    break
                hull.pop()
            hull.append(i)
        return hull

    return np.unique(first[chain(kept) + chain(kept[::-1])])


def _bucket_of(pos, n, threshold):
    """LTTB bucket (0-based) of a position 1..n-2, exactly as floor(i * w) + 1 <= pos < floor((i + 1) * w) + 1."""
    w = (n - 2) / F.lit(float(threshold - 2))

    def start(i):
        return F.floor(i * w) + 1

    i0 = F.least(F.greatest(F.floor((pos - 1) / w), F.lit(0)), F.lit(threshold - 3))
    i1 = F.when(start(i0 + 1) <= pos, i0 + 1).when(start(i0) > pos, i0 - 1).otherwise(i0)
    return F.least(F.greatest(i1, F.lit(0)), F.lit(threshold - 3)).cast("bigint")


def _pick_candidates(threshold: int):
    """Per series: the sequential LTTB pass over bucket candidates (first point, hull points, last point)."""

    def pick(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_b", "pos"], kind="mergesort").reset_index(drop=True)
        b = pdf["_b"].to_numpy()
        xs = pdf["_x"].to_numpy(dtype=np.float64)
        ys = pdf["_y"].to_numpy(dtype=np.float64)
        nx = pdf["_nx"].to_numpy(dtype=np.float64)
        ny = pdf["_ny"].to_numpy(dtype=np.float64)
        bounds = np.searchsorted(b, np.arange(-1, threshold))
        first, last = 0, len(pdf) - 1
        keep = [first]
        a = first
        for i in range(threshold - 2):
            lo, hi = bounds[i + 1], bounds[i + 2]
            if i < threshold - 3:
                cx, cy = nx[lo], ny[lo]
            else:
                cx, cy = xs[last], ys[last]
            area = np.abs((xs[a] - cx) * (ys[lo:hi] - ys[a]) - (xs[a] - xs[lo:hi]) * (cy - ys[a]))
            a = lo + int(np.argmax(area))
            keep.append(a)
        keep.append(last)
        return pdf.iloc[keep]

    return pick


def _bucket_hulls(pdf: pd.DataFrame) -> pd.DataFrame:
    """For every bucket in a block of rows: the corners of its hull and its first point."""
    pdf = pdf.drop(columns=["_blk"], errors="ignore").sort_values(["_b", "pos"], kind="mergesort").reset_index(drop=True)
    b = pdf["_b"].to_numpy()
    xs = pdf["_x"].to_numpy(dtype=np.float64)
    ys = pdf["_y"].to_numpy(dtype=np.float64)
    starts = np.flatnonzero(np.r_[True, b[1:] != b[:-1]])
    ends = np.r_[starts[1:], len(b)]
    keep = []
    for lo, hi in zip(starts, ends):
        if hi - lo <= 3:
            keep.append(np.arange(lo, hi))
        else:
            keep.append(lo + np.union1d(hull_corners(xs[lo:hi], ys[lo:hi]), [0]))
    return pdf.iloc[np.concatenate(keep)] if keep else pdf


def lttb(df: DataFrame, by: str, x: str, y: str, threshold: int, chunk: int = 200_000) -> DataFrame:
    """Per ``by`` group, the points kept by Largest-Triangle-Three-Buckets, exactly as :func:`lttb_indices`.

    Series of at most ``threshold`` points pass through. No task holds a
    whole series: positions come from :func:`series_positions`;
    bucket means are aggregates; each bucket is reduced, in parallel and in
    chunks, to the corners of its convex hull (a triangle's area against
    fixed neighbours is the absolute value of a linear function, largest at
    a corner) plus its first point; only these candidates, a few per
    bucket, meet in the sequential pass that picks one point per bucket.
    Rows need a non-null ``x`` (number or timestamp, taken in epoch seconds)
    and a finite ``y``; ties in ``x`` are ordered by ``y``.
    """
    xt = dict(df.dtypes)[x]
    xs = F.unix_micros(F.col(x)).cast("double") / F.lit(1e6) if xt.startswith("timestamp") else F.col(x).cast("double")
    pts = df.select(by, x, y).withColumn("_x", xs).withColumn("_y", F.col(y).cast("double"))
    pos = series_positions(pts, by, [F.col(x), F.col(y)])
    short = pos.where(F.col("_n") <= threshold).select(by, x, y)
    long = pos.where(F.col("_n") > threshold)
    long = long.withColumn(
        "_b",
        F.when(F.col("pos") == 0, F.lit(-1).cast("bigint"))
        .when(F.col("pos") == F.col("_n") - 1, F.lit(threshold - 2).cast("bigint"))
        .otherwise(_bucket_of(F.col("pos"), F.col("_n"), threshold)),
    )
    cols = [by, x, y, "_x", "_y", "pos", "_b"]
    inner = long.where(F.col("_b").between(0, threshold - 3)).select(*cols)
    means = inner.groupBy(by, "_b").agg(F.avg("_x").alias("_nx"), F.avg("_y").alias("_ny"))
    schema = inner.schema
    # Stage 1: blocks of about ``chunk`` consecutive points, every bucket (or
    # bucket part) in a block reduced to the corners of its hull. Stage 2: whole
    # buckets regrouped by block of bucket numbers and reduced again.
    stage1 = inner.withColumn("_blk", F.floor(F.col("pos") / chunk)).groupBy(by, "_blk").applyInPandas(
        _bucket_hulls, schema
    )
    per_block = max(1, chunk // 4)
    stage2 = stage1.withColumn("_blk", F.floor(F.col("_b") / per_block)).groupBy(by, "_blk").applyInPandas(
        _bucket_hulls, schema
    )
    ends = long.where(~F.col("_b").between(0, threshold - 3)).select(*cols)
    nxt = means.withColumn("_b", F.col("_b") - 1)
    cand = stage2.unionByName(ends).join(nxt, [by, "_b"], "left")
    out_schema = cand.schema
    picked = cand.groupBy(by).applyInPandas(_pick_candidates(threshold), out_schema)
    return short.unionByName(picked.select(by, x, y))
