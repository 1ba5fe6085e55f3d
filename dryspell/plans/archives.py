"""Archives of differing layouts as one table, and what their rainfall and climate records say per cell and gauge."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dryspell.functions.names import month_start, normalize_freq, normalize_var
from dryspell.functions.sources import default_source_col
from dryspell.functions.values import finite
from dryspell.plans import sqltext as sq
from dryspell.plans.forecast import CLIMATOLOGY_YEARS, monthly_precip
from dryspell.plans.grid import snap_stations
from dryspell.sources.layout import to_observations
from dryspell.sources.tables import read_table, read_tables, union_aligned

# ---------------------------------------------------------------- one table from many layouts


def combined(tables: dict[str, DataFrame]) -> DataFrame:
    """Long and wide observation tables one below the other, with one spelling of names; ``origin`` names the table.

    Columns are matched by meaning and those a table lacks are NULL. Nothing is
    merged or dropped.
    """
    rows = reduce(union_aligned, [to_observations(t).withColumn("origin", F.lit(name)) for name, t in tables.items()])
    return rows.select(
        "origin", "delivery", F.to_date("date").alias("date"),
        F.coalesce("cell_id", F.when(F.col("lon").isNotNull() & F.col("lat").isNotNull(),
                                     F.format_string("%.6f_%.6f", "lon", "lat"))).alias("cell_id"),
        "lon", "lat", normalize_freq("freq").alias("freq"), normalize_var("var").alias("var"), "source", "scale",
        finite("value").alias("value"))


def combine_archives(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Base, deliveries and legacy wide files as one long observation table."""
    return combined({name: read_table(spark, lake_dir, name) for name in ("observations", "obs_updates", "obs_wide")})


# ---------------------------------------------------------------- rainfall against its own history


def anomalies(obs: DataFrame, years=CLIMATOLOGY_YEARS) -> DataFrame:
    """Each cell's monthly rainfall against the same calendar months of its record: anomaly, percent of normal, percentile."""
    rain = monthly_precip(obs).select("cell_id", "month", F.round("value", 3).alias("rain_mm"), F.month("month").alias("m"))
    same = Window.partitionBy("cell_id", "m")
    normal = F.when(F.year("month").between(*years), F.col("rain_mm"))
    rain = rain.withColumn("normal_mm", F.avg(normal).over(same)).withColumn("normal_years", F.count(normal).over(same))
    return rain.select(
        "cell_id", "month", "rain_mm", "normal_mm", "normal_years", (F.col("rain_mm") - F.col("normal_mm")).alias("anomaly_mm"),
        F.try_divide(100 * F.col("rain_mm"), F.col("normal_mm")).alias("percent_of_normal"),
        (100 * F.cume_dist().over(same.orderBy("rain_mm"))).alias("percentile"))


def rainfall_anomalies(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Monthly rainfall of every cell against its own history."""
    return anomalies(read_table(spark, lake_dir, "observations"))


# ---------------------------------------------------------------- climate at gauges


def gauge_climate(stations: DataFrame, cells: DataFrame, obs: DataFrame, product="CHIRPS",
                  variables=("precip", "tmean", "pet")) -> DataFrame:
    """Monthly series of ``variables`` at every gauge, from its nearest cell; months without any value are left out.

    A cell's variable comes from its default source, or from all sources if the
    cell has no row of that one.
    """
    gauges = snap_stations(stations, cells).where(F.col("cell_id").isNotNull()).select("codigo", "cell_id")
    rows = obs.where((F.col("ds") == product) & (F.col("freq") == "M")).withColumn("var", normalize_var("var"))
    rows = rows.where(F.col("var").isin(*variables)).join(gauges, "cell_id", "left_semi")
    wanted = F.coalesce(F.col("source") == default_source_col("ds", "var"), F.lit(False))
    months = rows.groupBy("cell_id", "var", month_start("date").alias("month")).agg(
        F.max(F.when(wanted, finite("value"))).alias("some"), F.max(finite("value")).alias("every"), F.max(wanted).alias("has"))
    has = F.max("has").over(Window.partitionBy("cell_id", "var"))
    values = months.withColumn("value", F.when(has, F.col("some")).otherwise(F.col("every"))).where("value IS NOT NULL")
    series = values.groupBy("cell_id", "month").agg(*[F.max(F.when(F.col("var") == v, F.col("value"))).alias(v) for v in variables])
    return gauges.join(series, "cell_id").select("codigo", "cell_id", "month", *variables)


def station_climate_series(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Monthly rainfall, temperature and evapotranspiration at every gauge, as input for river models."""
    return gauge_climate(*read_tables(spark, lake_dir, "stations", "cells", "observations"))


# ---------------------------------------------------------------- reference SQL

_FREQ = f"CASE WHEN {sq.MONTHLY} THEN 'M' ELSE upper(trim(freq)) END"
_CELL = "coalesce(cell_id, CASE WHEN {lon} IS NOT NULL AND {lat} IS NOT NULL THEN printf('%.6f_%.6f', {lon}, {lat}) END)"


def _long(table: str, delivery: str) -> str:
    return (f"SELECT '{table}' AS origin, {delivery} AS delivery, {sq.day('date')} AS date, {_CELL.format(lon='lon', lat='lat')} "
            f"AS cell_id, lon, lat, {_FREQ} AS freq, {sq.NORM_VAR} AS var, source, scale, {sq.fin('value')} AS value FROM {table}")


def _wide(column: str, name: str) -> str:
    return (f"SELECT 'obs_wide', NULL, {sq.day('fecha')}, {_CELL.format(lon='longitude', lat='latitude')}, longitude, latitude, "
            f"{_FREQ}, '{name}', NULL, NULL, {sq.fin(column)} FROM obs_wide")


COMBINE_ARCHIVES_SQL = " UNION ALL ".join([
    _long("observations", "CAST(NULL AS INT)"), _long("obs_updates", "delivery"), _wide("prec", "precip"),
    _wide("t_mean", "tmean"), _wide("etp", "pet"), _wide("wb", "balance"), _wide("SPI", "SPI")])

RAINFALL_ANOMALIES_SQL = f"""
WITH m AS (SELECT cell_id, {sq.month_of('date')} AS month, round(avg({sq.fin('value')}), 3) AS rain_mm FROM observations
           WHERE ds = 'CHIRPS' AND source = 'SAT_RAW' AND {sq.IS_PRECIP} AND {sq.MONTHLY} AND cell_id IS NOT NULL
           GROUP BY ALL HAVING rain_mm IS NOT NULL),
n AS (SELECT a.cell_id, a.month, a.rain_mm, avg(b.rain_mm) FILTER (year(b.month) BETWEEN 1991 AND 2020) AS normal_mm,
             count(*) FILTER (year(b.month) BETWEEN 1991 AND 2020) AS normal_years,
             100.0 * count(*) FILTER (b.rain_mm <= a.rain_mm) / count(*) AS percentile
      FROM m a JOIN m b ON a.cell_id = b.cell_id AND month(a.month) = month(b.month) GROUP BY ALL)
SELECT cell_id, month, rain_mm, normal_mm, normal_years, rain_mm - normal_mm AS anomaly_mm,
       CASE WHEN normal_mm <> 0 THEN 100 * rain_mm / normal_mm END AS percent_of_normal, percentile
FROM n
"""

STATION_CLIMATE_SERIES_SQL = f"""
WITH g AS (SELECT s.codigo, arg_min(c.cell_id, (sqrt((c.lon - s.lon) ** 2 + (c.lat - s.lat) ** 2), c.id)) AS cell_id
           FROM stations s JOIN cells c ON c.source = 'CHIRPS' AND abs(c.lon - s.lon) <= 0.15 AND abs(c.lat - s.lat) <= 0.15
           GROUP BY s.codigo),
r AS (SELECT cell_id, {sq.NORM_VAR} AS var, {sq.month_of('date')} AS month, source, {sq.fin('value')} AS v FROM observations
      WHERE ds = 'CHIRPS' AND freq = 'M'),
p AS (SELECT *, coalesce(source = CASE WHEN var = 'pet' THEN 'PET_HARGREAVES' ELSE 'SAT_RAW' END, false) AS wanted FROM r),
h AS (SELECT *, bool_or(wanted) OVER (PARTITION BY cell_id, var) AS has FROM p),
m AS (SELECT cell_id, month, max(v) FILTER (var = 'precip') AS precip, max(v) FILTER (var = 'tmean') AS tmean,
             max(v) FILTER (var = 'pet') AS pet FROM h WHERE wanted OR NOT has GROUP BY ALL)
SELECT codigo, cell_id, month, precip, tmean, pet FROM g JOIN m USING (cell_id)
WHERE coalesce(precip, tmean, pet) IS NOT NULL
"""
