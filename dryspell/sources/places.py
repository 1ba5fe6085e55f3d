"""Observation archives arranged by place, so that an area is read without the rest.

Rows are sorted along a Z-shaped curve that visits neighbouring places one
after the other. Each file, and each page of a file, then covers a small area.
Parquet keeps the smallest and largest coordinate of each, so Spark skips those
that can't hold the wanted ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dryspell.functions.grid import lat_of_id, lon_of_id
from dryspell.functions.values import is_finite

#: Bits of each coordinate along the curve: steps of 0.0003 degrees of longitude.
_BITS = 20
#: Rows that are read or skipped together.
PAGE = 4000
#: Moves the bits of a number apart, step by step, until there is one free place between any two.
_SPREAD = ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555))


def curve_place(lon: Column, lat: Column) -> Column:
    """A place's position along the curve: the bits of longitude and latitude in turn."""
    def spread(share: Column) -> Column:
        x = F.least(F.greatest(F.floor(share * 2**_BITS), F.lit(0)), F.lit(2**_BITS - 1)).cast("long")
        for by, mask in _SPREAD:
            x = x.bitwiseOR(F.shiftleft(x, by)).bitwiseAND(F.lit(mask))
        return x

    return spread((lon + 180) / 360).bitwiseOR(F.shiftleft(spread((lat + 90) / 180), 1))


def write_by_place(obs: DataFrame, folder: str) -> None:
    """Write a copy of an observation table that ``read_area`` can search.

    A missing lon or lat is read from the cell's id. Rows that have no place
    even so are kept apart, as they are.
    """
    filled = obs.withColumn("lon", F.coalesce("lon", lon_of_id("cell_id"))).withColumn("lat", F.coalesce("lat", lat_of_id("cell_id")))
    order = ["located", "_place", "date"]
    placed = filled.withColumn("located", is_finite("lon") & is_finite("lat")).withColumn("_place", curve_place(F.col("lon"), F.col("lat")))
    placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("_place").write.partitionBy(
        "located").option("parquet.page.row.count.limit", PAGE).parquet(folder)


def read_area(spark: SparkSession, folder: str, south: float, north: float, west: float, east: float, start: str, end: str) -> DataFrame:
    """The rows of an area and a period, limits included; the whole last day counts. One cell is an area too."""
    inside = F.col("lat").between(south, north) & F.col("lon").between(west, east)
    days = (F.col("date") >= F.lit(start).cast("timestamp")) & (F.col("date") < F.date_add(F.lit(end).cast("date"), 1).cast("timestamp"))
    return spark.read.parquet(folder).where(F.col("located") & inside & days).drop("located")
