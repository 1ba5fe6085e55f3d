"""Rank statistics of short series: is there a trend, and how steep is it?

Both look at all pairs of a series' points, so outliers and skewed values, as
rainfall has them, do no harm. A series is one row's array here. Use them for
yearly or monthly values, whose number the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _median(values: Column) -> Column:
    """The middle of an array of numbers, or the mean of the two in the middle; null if it is empty."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def rank_trends(series: DataFrame, by: str | list[str], time: str, value: str) -> DataFrame:
    """Mann-Kendall test and median slope of every series: ``by``, n, s, z, slope.

    ``series`` has one row per point with a number in ``time`` and in
    ``value``; points where either is null are left out. s counts the pairs
    that rise, less those that fall. z is s by its standard deviation without a
    trend, allowing for equal values and, by one step towards 0, for whole
    numbers; beyond 1.96 either way a trend is significant at 5 %. slope is the
    median rise per unit of time. Series of one point have z 0 and no slope.
    """
    by = [by] if isinstance(by, str) else list(by)
    rows = series.where(F.col(time).isNotNull() & F.col(value).isNotNull())
    points = rows.groupBy(*by).agg(F.collect_list(F.struct(F.col(time).alias("t"), F.col(value).alias("v"))).alias("_points"))

    def rises(a: Column) -> Column:
        later = F.filter("_points", lambda b: b["t"] > a["t"])
        return F.transform(later, lambda b: F.struct(F.signum(b["v"] - a["v"]).alias("way"), ((b["v"] - a["v"]) / (b["t"] - a["t"])).alias("slope")))

    # Equal values: t (t - 1) (2t + 5) for each group of t is (t - 1) (2t + 5) for each of its points.
    def tie(a: Column) -> Column:
        t = F.size(F.filter("_points", lambda b: b["v"] == a["v"]))
        return ((t - 1) * (2 * t + 5)).cast("double")

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda x, y: x + y)

    pairs = points.select(*by, F.size("_points").cast("long").alias("n"), total(F.transform("_points", tie)).alias("_ties"),
                          F.flatten(F.transform("_points", rises)).alias("_pairs"))
    n, s = F.col("n"), F.col("s")
    spread = F.sqrt((n * (n - 1) * (2 * n + 5) - F.col("_ties")) / 18)
    return pairs.withColumn("s", total(F.col("_pairs.way")).cast("long")).select(
        *by, "n", "s", F.when(s == 0, 0.0).otherwise(F.try_divide(s - F.signum(s), spread)).alias("z"),
        _median(F.col("_pairs.slope")).alias("slope"))
