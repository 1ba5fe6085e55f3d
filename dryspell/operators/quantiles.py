"""Exact order statistics without gathering a group's values anywhere.

Spark's exact ``percentile`` keeps every value of a group in one buffer, which
a column of a very large table can't afford. Here the values are only counted,
in ever narrower ranges, until the wanted one is alone in its range. Each pass
returns a fixed number of counts per group, however large the table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dryspell.operators.keys import null_safe_join
from dryspell.operators.sizing import broadcast_if_small
from dryspell.sources.storage import reliable_checkpoint

#: Ranges that each pass tells apart.
BINS = 4096


def exact_median(df: DataFrame, by, value: str, bins: int = BINS) -> DataFrame:
    """Per ``by`` group: ``n`` (non-null values) and ``median`` (mean of the two middle values for even n).

    Values are finite numbers or null. A first pass finds each group's size and
    extremes. Every further one counts the values in ``bins`` equal parts of the
    range that holds the middle, and goes on with the smallest and largest
    value of the part where it lies. A million evenly spread values take two
    such passes; each outlier that stretches the range costs one more at most.
    """
    by = [by] if isinstance(by, str) else list(by)
    if not by:
        raise ValueError("exact_median needs at least one grouping column")
    rows = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_v"))
    # a and b are the middle values' places from 0; below counts the values under the range.
    state = rows.groupBy(*by).agg(F.count("*").alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    state = reliable_checkpoint(state.select(
        *by, "n", F.floor((F.col("n") - 1) / 2).alias("a"), F.floor(F.col("n") / 2).alias("b"), F.lit(0).cast("long").alias("below"), "lo", "hi"))
    done = []
    while True:
        done.append(state.where("lo = hi").select(*by, "n", F.col("lo").alias("median")))
        if "middle" in state.columns:
            done.append(state.where("middle IS NOT NULL").select(*by, "n", F.col("middle").alias("median")))
            state = state.where("middle IS NULL").drop("middle")
        state = state.where("lo < hi")
        if state.isEmpty():
            break
        # Halves, as the range of very large numbers would be infinite.
        part = F.floor(bins * ((F.col("_v") / 2 - F.col("lo") / 2) / (F.col("hi") / 2 - F.col("lo") / 2)))
        inside = null_safe_join(rows, broadcast_if_small(state), by).where(F.col("_v").between(F.col("lo"), F.col("hi")))
        counts = inside.groupBy(*by, "n", "a", "b", "below", F.least(part, F.lit(bins - 1)).alias("part")).agg(
            F.count("*").alias("count"), F.min("_v").alias("lo"), F.max("_v").alias("hi"))
        upto = F.sum("count").over(Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow))
        counts = counts.withColumn("upto", F.col("below") + upto).withColumn("below", F.col("upto") - F.col("count"))
        first, second = (F.col(k).between(F.col("below"), F.col("upto") - 1) for k in "ab")
        chosen = counts.where(first | second).groupBy(*by, "n", "a", "b").agg(
            F.min("below").alias("below"), F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.count("*").alias("parts"),
            F.min("hi").alias("left"), F.max("lo").alias("right"))
        # If the middle values lie in two parts, they are the last one of the first and the first one of the second.
        middle = F.when(F.col("parts") == 2, (F.col("left") + F.col("right")) / 2)
        state = reliable_checkpoint(chosen.select(*by, "n", "a", "b", "below", "lo", "hi", middle.alias("middle")))
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out
