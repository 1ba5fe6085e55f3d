"""Nearest-date (as-of) lookups, for all maps at once or for each series by itself.

A map asked for a date with no data falls back to the nearest date that has a
finite value. The set of candidate dates is the set of distinct dates of the
data, which the calendar bounds (a few thousand days even over decades) no
matter how many rows there are. It is gathered once as a sorted array and the
nearest earlier and later dates are found with array functions, so the
lookup needs no cross join and no window without a partition key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _nearest(target: Column, candidates: Column) -> Column:
    """Element of ``candidates`` nearest to ``target``; ties go to the earlier date."""
    before = F.array_max(F.filter(candidates, lambda d: d <= target))
    after = F.array_min(F.filter(candidates, lambda d: d >= target))
    return (
        F.when(before.isNull(), after)
        .when(after.isNull(), before)
        .when(F.datediff(target, before) <= F.datediff(after, target), before)
        .otherwise(after)
    )


def used_dates(targets: DataFrame, rows: DataFrame, date_col: str = "date", finite_col: str = "has_finite",
               target_col: str = "target_date") -> DataFrame:
    """Resolve every target date against the dates present in ``rows``.

    ``used_date`` is the target when any row has that date, else the nearest
    date with a finite value (ties earlier), NULL when there is none.
    ``fallback_used`` tells whether they differ. ``rows`` needs a date column
    and a boolean telling whether the row's value is finite.
    """
    per_date = rows.groupBy(F.col(date_col).alias("d")).agg(F.max(F.col(finite_col)).alias("f"))
    arrays = per_date.select(
        F.struct(
            F.sort_array(F.collect_list("d")).alias("any"),
            F.sort_array(F.collect_list(F.when(F.col("f"), F.col("d")))).alias("fin"),
        )
    ).scalar()
    t = F.col(target_col)
    empty = F.array().cast("array<date>")
    # The arrays are attached in their own projection: subqueries may not
    # appear inside the higher-order functions that search them.
    with_arrays = targets.withColumn("_arr", arrays).withColumn(
        "_any", F.coalesce(F.col("_arr.any"), empty)
    ).withColumn("_fin", F.coalesce(F.col("_arr.fin"), empty)).drop("_arr")
    used = F.when(F.array_contains("_any", t), t).otherwise(_nearest(t, F.col("_fin")))
    return (
        with_arrays.withColumn("used_date", used)
        .withColumn("fallback_used", F.coalesce(F.col("used_date") != t, F.lit(False)))
        .drop("_any", "_fin")
    )


def used_month_dates(rows: DataFrame, start: str, end: str, date_col: str = "date", finite_col: str = "has_finite",
                     target_col: str = "target_date") -> DataFrame:
    """:func:`used_dates` for the first day of every month from ``start`` to ``end``.

    The distinct dates are aggregated into two sorted arrays in one row, and
    the targets are exploded from that same row, so the lookup needs neither
    a join nor a subquery.
    """
    per_date = rows.groupBy(F.col(date_col).alias("d")).agg(F.max(F.col(finite_col)).alias("f"))
    arrays = per_date.agg(
        F.sort_array(F.collect_list("d")).alias("_any"),
        F.sort_array(F.collect_list(F.when(F.col("f"), F.col("d")))).alias("_fin"),
    )
    t = F.col(target_col)
    out = arrays.select(F.explode(month_sequence(start, end)).alias(target_col), "_any", "_fin")
    used = F.when(F.array_contains("_any", t), t).otherwise(_nearest(t, F.col("_fin")))
    return out.select(target_col, used.alias("used_date")).withColumn(
        "fallback_used", F.coalesce(F.col("used_date") != t, F.lit(False))
    )


def used_dates_by(targets: DataFrame, rows: DataFrame, by, date_col: str = "date", finite_col: str = "has_finite",
                  target_col: str = "target_date") -> DataFrame:
    """:func:`used_dates` resolved separately for every ``by`` group (a station, a cell).

    ``targets`` holds the ``by`` columns and the target date; each group's
    dates are gathered into one array (bounded by the calendar).
    """
    by = [by] if isinstance(by, str) else list(by)
    per_date = rows.groupBy(*by, F.col(date_col).alias("d")).agg(F.max(F.col(finite_col)).alias("f"))
    arrays = per_date.groupBy(*by).agg(
        F.collect_list("d").alias("_any"),
        F.sort_array(F.collect_list(F.when(F.col("f"), F.col("d")))).alias("_fin"),
    )
    t = F.col(target_col)
    out = targets.join(arrays, by, "left")
    used = F.when(F.array_contains(F.coalesce("_any", F.array().cast("array<date>")), t), t).otherwise(
        _nearest(t, F.coalesce("_fin", F.array().cast("array<date>")))
    )
    return (
        out.withColumn("used_date", used)
        .withColumn("fallback_used", F.coalesce(F.col("used_date") != t, F.lit(False)))
        .drop("_any", "_fin")
    )


def month_targets(spark, start: str, end: str, col: str = "target_date") -> DataFrame:
    """First day of every month from ``start`` to ``end`` (``YYYY-MM-DD``), one row each."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias(col)
    )


def month_sequence(start: str, end: str) -> Column:
    """Array column of the first day of every month from ``start`` to ``end``."""
    return F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("INTERVAL 1 MONTH"))


def nearest_in_series(rows: DataFrame, series: DataFrame, by: str, date: str, columns: list[str]) -> DataFrame:
    """Add to each of ``rows`` the row of its own series that is nearest in time, as struct ``nearest`` (null if it has none).

    ``series`` has ``by``, a date column ``at`` and ``columns``, with one row per
    date. Ties go to the earlier date. Both sides are sorted together by ``by``
    and date, and the last series row met on the way is kept, once forwards and
    once backwards. So nothing is gathered or joined, and a series may have any length.
    """
    point = F.struct("at", *columns)
    empty = F.lit(None).cast(series.select(point.alias("p")).schema["p"].dataType)
    held = rows.select(by, F.col(date).alias("_at"), F.struct(*rows.columns).alias("_row"), empty.alias("_point"))
    both = held.unionByName(series.select(by, F.col("at").alias("_at"), F.lit(None).cast(held.schema["_row"].dataType).alias("_row"), point.alias("_point")))

    def met(order: Column) -> Column:
        so_far = Window.partitionBy(by).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return F.last("_point", ignorenulls=True).over(so_far)

    both = both.withColumn("_before", met(F.col("_at").asc())).withColumn("_after", met(F.col("_at").desc())).where("_row IS NOT NULL")
    gap_before, gap_after = F.datediff("_at", F.col("_before.at")), F.datediff(F.col("_after.at"), F.col("_at"))
    nearer = F.when(F.col("_after").isNull() | (gap_before <= gap_after), F.col("_before")).otherwise(F.col("_after"))
    return both.select("_row.*", nearer.alias("nearest"))
