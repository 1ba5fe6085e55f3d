"""Exports for the web client and for users: series and map CSVs, zone JSON records, GeoJSON points.

Each query writes its files under a fresh job folder and returns the rows
read back from them, so what is returned is what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dryspell.plans.history import CELL_SERIES_SQL, GRID_MAP_SQL, ZONE_MAP_SQL, cell_series, grid_map, zone_map
from dryspell.sources.exports import geojson_feature, write_csv, write_json_lines, write_text_lines
from dryspell.sources.storage import job_dir
from dryspell.sources.tables import read_table


def export_series_csv(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every cell's SPI-3 series as CSV: cell_id, date, value, category, quality."""
    rows = cell_series(spark, lake_dir).select(
        "cell_id", "date", "value", "category", F.lit("good").alias("quality")
    )
    path = write_csv(rows, job_dir(spark, "series-csv"))
    return spark.read.option("header", True).schema(
        "cell_id string, date date, value double, category string, quality string"
    ).csv(path)


def export_map_csv(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The monthly SPI-3 maps of all cells as one stacked CSV ordered by target date, then cell."""
    rows = grid_map(spark, lake_dir).select("target_date", "cell_id", "lat", "lon", "value", "category")
    path = write_csv(rows.orderBy("target_date", "cell_id"), job_dir(spark, "map-csv"))
    return spark.read.option("header", True).schema(
        "target_date date, cell_id string, lat double, lon double, value double, category string"
    ).csv(path)


def export_json_records(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Zone map records as JSON lines (target_date, id, name, value, category), null fields kept."""
    rows = zone_map(spark, lake_dir).select(
        "target_date", F.col("zone_id").alias("id"), F.col("nombre").alias("name"), "value", "category"
    )
    path = write_json_lines(rows, job_dir(spark, "zone-json"))
    return spark.read.schema(
        "target_date date, id int, name string, value double, category string"
    ).json(path)


POINT_PROPERTIES = (
    ("date", "timestamp"), ("region_id", "string"), ("value", "double"), ("precip_mm", "double"),
    ("temp_c", "double"), ("station_type", "string"),
)


def point_features(points: DataFrame) -> DataFrame:
    """One GeoJSON Point feature per point with coordinates (repeats kept)."""
    rows = points.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return rows.select(geojson_feature("latitude", "longitude", POINT_PROPERTIES).alias("feature"))


def points_geojson(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Dashboard points as GeoJSON features, written one per line."""
    path = write_text_lines(point_features(read_table(spark, lake_dir, "dashboard_points")), "feature",
                            job_dir(spark, "points-geojson"))
    return spark.read.text(path).withColumnRenamed("value", "feature")


# ---------------------------------------------------------------- reference SQL (DuckDB), compared in the tests

EXPORT_SERIES_CSV_SQL = f"SELECT cell_id, date, value, category, 'good' AS quality FROM ({CELL_SERIES_SQL})"

EXPORT_MAP_CSV_SQL = f"SELECT target_date, cell_id, lat, lon, value, category FROM ({GRID_MAP_SQL})"

EXPORT_JSON_RECORDS_SQL = f"SELECT target_date, zone_id AS id, nombre AS name, value, category FROM ({ZONE_MAP_SQL})"
