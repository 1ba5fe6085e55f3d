"""Satellite rainfall, corrected against rainfall that gauges confirm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dryspell.functions.names import is_daily, var_is
from dryspell.functions.values import finite
from dryspell.sources.tables import read_table


def _quantile(ordered: Column, share: Column) -> Column:
    """Linearly interpolated quantile of a sorted array."""
    at = share * (F.size(ordered) - 1)
    low, high = F.get(ordered, F.floor(at).cast("int")), F.get(ordered, F.ceil(at).cast("int"))
    return low + (at - F.floor(at)) * (high - low)


def matched_rainfall(days: DataFrame, steps: int = 10) -> DataFrame:
    """Daily rainfall with the mean, the wet days and the distribution of a trusted record.

    ``days`` has cell_id, date, raw and trusted (often null), one row per cell
    and date. Each calendar month of a cell is corrected by the days that have
    both: raw values are scaled to the trusted mean, the smallest become 0
    until as many days are dry as in the trusted record, and the rest follow a
    curve through ``steps`` + 1 quantiles of both. Beyond the curve its end's
    difference is kept. ``corrected_mm`` is null without such days, or if all of
    them have no raw rain. ``pairs`` is their number; use results of few pairs
    with care, as one nearly dry raw value then scales all others up.
    """
    both = F.col("trusted").isNotNull()
    # One row per cell and calendar month, whose days the calendar bounds.
    months = days.where("raw IS NOT NULL").groupBy("cell_id", F.month("date").alias("month")).agg(
        F.collect_list(F.struct("date", "raw", "trusted")).alias("days"), F.count("trusted").alias("pairs"),
        F.avg(F.when(both, F.col("raw"))).alias("mean_raw"), F.avg("trusted").alias("mean_trusted"),
        F.avg((F.col("trusted") == 0).cast("double")).alias("dry"))

    def scaled(raw: Column) -> Column:
        return F.round(F.try_divide(raw * F.col("mean_trusted"), F.col("mean_raw")), 6)

    months = months.withColumn("pair", F.filter("days", lambda d: d["trusted"].isNotNull()))
    months = months.withColumn("scaled", F.array_sort(F.transform("pair", lambda d: scaled(d["raw"]))))
    months = months.withColumn("threshold", F.round(_quantile(F.col("scaled"), F.col("dry")), 6))
    months = months.withColumn("wet", F.filter("scaled", lambda s: (s > 0) & (s >= F.col("threshold")))).withColumn(
        "rain", F.array_sort(F.filter(F.col("pair.trusted"), lambda y: y > 0)))
    points = F.array(*[F.struct(_quantile(F.col("wet"), F.lit(i / steps)).alias("x"), _quantile(F.col("rain"), F.lit(i / steps)).alias("y"))
                       for i in range(steps + 1)])
    months = months.withColumn("points", points)
    # Of points above each other the last one, which is the highest, stays.
    months = months.withColumn("curve", F.filter("points", lambda p, i: (i == steps) | (F.get("points", i + 1)["x"] > p["x"])))

    out = months.select("cell_id", "pairs", "mean_raw", "mean_trusted", "threshold", "curve", F.explode("days").alias("day"))
    out = out.withColumn("x", scaled(F.col("day.raw")))
    out = out.withColumn("passed", F.size(F.filter("curve", lambda p: p["x"] <= F.col("x"))))
    low, high, x = F.get("curve", F.col("passed") - 1), F.get("curve", F.col("passed")), F.col("x")
    end = F.coalesce(low, high)
    between = low["y"] + (x - low["x"]) / (high["x"] - low["x"]) * (high["y"] - low["y"])
    corrected = F.when((x <= 0) | (x < F.col("threshold")), 0.0).when(low.isNotNull() & high.isNotNull(), between).otherwise(
        F.greatest(x + end["y"] - end["x"], F.lit(0.0)))
    return out.select("cell_id", "day.date", F.col("day.raw").alias("raw_mm"), "pairs", F.when(x.isNotNull(), corrected).alias("corrected_mm"))


def corrected_satellite(obs: DataFrame, product="CHIRPS", satellite="SAT_RAW", gauges="OBS_IDW", trust: float = 0.9) -> DataFrame:
    """A product's daily satellite rainfall, corrected by interpolated gauge values of at least ``trust`` confidence."""
    value = finite("value")
    rows = obs.where((F.col("ds") == product) & var_is("var", "precip") & is_daily("freq") & F.col("cell_id").isNotNull()
                     & F.col("source").isin(satellite, gauges) & (value >= 0))
    sure = (F.col("source") == gauges) & (finite("conf_interp") >= trust)
    return matched_rainfall(rows.groupBy("cell_id", F.to_date("date").alias("date")).agg(
        F.avg(F.when(F.col("source") == satellite, value)).alias("raw"), F.avg(F.when(sure, value)).alias("trusted")))


def correct_satellite_rainfall(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every cell's daily satellite rainfall, corrected against trusted gauge-based rainfall."""
    return corrected_satellite(read_table(spark, lake_dir, "observations"))
