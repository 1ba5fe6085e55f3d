"""Areas of the observation archive: one cut out of it, one as a complete raster, and how many cells reported when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dryspell.functions.grid import cell_id_of
from dryspell.functions.names import is_monthly, month_start, normalize_var, var_is
from dryspell.functions.values import finite, is_finite
from dryspell.plans import sqltext as sq
from dryspell.plans.grid import make_grid
from dryspell.sources.places import read_area, write_by_place
from dryspell.sources.storage import job_dir, reliable_checkpoint
from dryspell.sources.tables import read_table

# ---------------------------------------------------------------- cut out


def area_extract(spark: SparkSession, lake_dir: str) -> DataFrame:
    """All observations of 2015 to 2024 around the city, from a copy of the archive that is arranged by place."""
    folder = job_dir(spark, "archive-by-place")
    write_by_place(read_table(spark, lake_dir, "observations"), folder)
    return read_area(spark, folder, 4.5, 5.0, -74.25, -73.75, "2015-01-01", "2024-12-31").select(
        "ds", "freq", "date", "cell_id", "lon", "lat", "var", "source", "scale", "value")


# ---------------------------------------------------------------- raster


def rain_raster(obs: DataFrame, south=4.0, north=5.5, west=-74.5, east=-73.5, step=0.05, product="CHIRPS", source="SAT_RAW") -> DataFrame:
    """Monthly rainfall in every square of a regular raster, in every month of the record; null where nothing was reported."""
    rows = obs.where((F.col("ds") == product) & (F.col("source") == source) & var_is("var", "precip") & is_monthly("freq"))
    cell = F.coalesce("cell_id", cell_id_of("lon", "lat")).alias("cell_id")
    # Read for the period and for the values.
    means = reliable_checkpoint(rows.groupBy(cell, month_start("date").alias("month")).agg(F.avg(finite("value")).alias("value")))
    months = means.agg(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))).scalar()
    squares = make_grid(obs.sparkSession, west, south, east, north, step).withColumn("months", months)
    squares = squares.select(F.explode("months").alias("month"), F.col("iy").cast("int").alias("row"), F.col("ix").cast("int").alias("col"),
                             "cell_id", "lat", "lon")
    return squares.join(means, ["month", "cell_id"], "left").select("month", "row", "col", "cell_id", "lat", "lon", "value")


def rainfall_raster(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Monthly rainfall as a complete raster over the study area, for GIS."""
    return rain_raster(read_table(spark, lake_dir, "observations"))


# ---------------------------------------------------------------- cells that reported

#: Size of the sketches that stand for sets of cells: 2 ** 14 counters, for a standard error of 0.8 %.
SKETCH = 14


def summarize_years(obs: DataFrame) -> DataFrame:
    """One short summary per product, variable and year: ds, var, year, rows, and a mergeable sketch of the cells that reported."""
    rows = obs.where(F.col("cell_id").isNotNull() & is_finite("value"))
    return rows.groupBy("ds", normalize_var("var").alias("var"), F.year(F.to_date("date")).alias("year")).agg(
        F.count("*").alias("rows"), F.hll_sketch_agg("cell_id", SKETCH).alias("cells"))


def count_periods(summaries: DataFrame) -> DataFrame:
    """Rows and distinct cells between any two years, from yearly summaries alone.

    Each period is the one that ends a year earlier, merged with one more
    summary. A cell that reports in several years counts once.
    """
    series = Window.partitionBy("ds", "var")
    starts = summaries.withColumn("starts", F.collect_list("year").over(series))
    starts = starts.withColumn("first_year", F.explode(F.filter("starts", lambda y: y <= F.col("year"))))
    period = Window.partitionBy("ds", "var", "first_year").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return starts.select("ds", "var", "first_year", F.col("year").alias("last_year"), F.sum("rows").over(period).alias("rows"),
                         F.hll_sketch_estimate(F.hll_union_agg("cells").over(period)).cast("double").alias("cells"))


def cells_by_period(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How many cells reported each product and variable between any two years."""
    folder = job_dir(spark, "yearly-cells")
    summarize_years(read_table(spark, lake_dir, "observations")).write.parquet(folder)
    return count_periods(spark.read.parquet(folder))


# ---------------------------------------------------------------- reference SQL

_PART = "CASE WHEN len(string_split(cell_id, '_')) = 2 THEN try_cast(string_split(cell_id, '_')[{}] AS DOUBLE) END"

AREA_EXTRACT_SQL = f"""
SELECT ds, freq, date, cell_id, x AS lon, y AS lat, var, source, scale, value
FROM (SELECT *, coalesce(lon, {_PART.format(1)}) AS x, coalesce(lat, {_PART.format(2)}) AS y FROM observations)
WHERE y BETWEEN 4.5 AND 5.0 AND x BETWEEN -74.25 AND -73.75 AND {sq.day('date')} BETWEEN '2015-01-01' AND '2024-12-31'
"""

RAINFALL_RASTER_SQL = f"""
WITH r AS (SELECT coalesce(cell_id, printf('%.6f_%.6f', lon, lat)) AS cell_id, {sq.month_of('date')} AS month, {sq.fin('value')} AS v
           FROM observations WHERE ds = 'CHIRPS' AND source = 'SAT_RAW' AND {sq.IS_PRECIP} AND {sq.MONTHLY}),
g AS (SELECT CAST(i AS INT) AS row, CAST(j AS INT) AS col, 4.025 + 0.05 * i AS lat, -74.475 + 0.05 * j AS lon FROM range(30) a(i), range(20) b(j)),
m AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM r),
v AS (SELECT cell_id, month, avg(v) AS value FROM r GROUP BY ALL)
SELECT m.month, row, col, printf('%.6f_%.6f', g.lon, g.lat) AS cell_id, lat, lon, value
FROM m, g LEFT JOIN v ON v.month = m.month AND v.cell_id = printf('%.6f_%.6f', g.lon, g.lat)
"""
