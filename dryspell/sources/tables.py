"""Reading the lake's Parquet tables.

A lake folder holds one Parquet dataset per table (``observations.parquet``,
``cells.parquet`` ...). Readers are lazy: filters and column selections that
follow reach the Parquet scan, so only needed columns and row groups are read.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables of a drought lake.
LAKE_TABLES = (
    "observations",
    "obs_updates",
    "obs_wide",
    "forecasts",
    "station_indices",
    "stations",
    "zones",
    "cells",
    "zone_weights",
    "dashboard_points",
    "station_zones",
)


def table_path(lake_dir: str, name: str) -> str:
    return os.path.join(lake_dir, f"{name}.parquet")


def pin_utc(spark: SparkSession) -> None:
    """Lake timestamps are UTC instants; dates are taken in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    """One table of a lake folder."""
    pin_utc(spark)
    return spark.read.parquet(table_path(lake_dir, name))


def read_tables(spark: SparkSession, lake_dir: str, *names: str) -> list[DataFrame]:
    """Several tables of a lake folder, in the order named."""
    return [read_table(spark, lake_dir, n) for n in names]


# Columns that hold instants in the lake's tables.
TEMPORAL_COLUMNS = ("date", "datetime", "time", "fecha", "fecha_inicial", "fecha_final", "received_at", "issued_at")


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet; nanosecond timestamps, which Spark rejects by default, are read as longs and converted.

    The fallback turns on ``spark.sql.legacy.parquet.nanosAsLong`` for the
    session (it only changes how nanosecond columns are read) and converts
    the lake's temporal columns back to timestamps (microsecond precision).
    """
    try:
        df = spark.read.parquet(path)
        return df
    except Exception as e:
        if "NANOS" not in str(e).upper():
            raise
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    df = spark.read.parquet(path)
    for f in df.schema.fields:
        if f.name.lower() in TEMPORAL_COLUMNS and f.dataType.simpleString() == "bigint":
            df = df.withColumn(f.name, F.timestamp_micros(F.floor(F.col(f.name) / 1000)))
    return df


def read_dataset(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Read one or many Parquet paths as one table, aligning columns by name.

    Each path is read on its own and the parts are unioned by name, so files
    whose schemas differ (an added column, a timestamp stored with another
    precision) still combine; missing columns become NULL.
    """
    pin_utc(spark)
    if isinstance(paths, str):
        paths = [paths]
    out = None
    for p in paths:
        part = _read_parquet(spark, p)
        out = part if out is None else union_aligned(out, part)
    if out is None:
        raise ValueError("read_dataset needs at least one path")
    return out


def union_aligned(a: DataFrame, b: DataFrame) -> DataFrame:
    """``UNION ALL BY NAME``; timestamp columns of differing types become plain timestamps."""
    ta = dict((f.name, f.dataType.simpleString()) for f in a.schema.fields)
    tb = dict((f.name, f.dataType.simpleString()) for f in b.schema.fields)
    stamps = {"timestamp", "timestamp_ntz", "date"}
    for name in set(ta) & set(tb):
        if ta[name] != tb[name] and ta[name] in stamps and tb[name] in stamps:
            a = a.withColumn(name, a[name].cast("timestamp"))
            b = b.withColumn(name, b[name].cast("timestamp"))
    return a.unionByName(b, allowMissingColumns=True)
