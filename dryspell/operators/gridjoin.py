"""Spatial joins between grids and points, as bucketed equi-joins.

Catalyst has no range join, so every point is given the integer bucket of a
square grid whose side is at least the search distance. A candidate then
lies in the point's bucket or one of its eight neighbours: the point side
is exploded to those nine buckets, equi-joined, and the exact distance or
containment test filters the pairs. Work grows with the candidates near
each point, never with all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEIGHBOURS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def bucket(c, size: float) -> Column:
    """Bucket of a coordinate, as a whole double: its neighbours have a number too, however far off it is."""
    at = (F.col(c) if isinstance(c, str) else c) / F.lit(size)
    return F.when(F.abs(at) < 2.0**53, F.floor(at).cast("double")).otherwise(at)


def with_neighbour_buckets(df: DataFrame, lon: str, lat: str, size: float) -> DataFrame:
    """The row once per bucket of the 3x3 block around its own, as ``_bx``, ``_by``."""
    offs = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in NEIGHBOURS])
    return df.withColumn("_o", F.explode(offs)).withColumn("_bx", bucket(lon, size) + F.col("_o.dx")).withColumn(
        "_by", bucket(lat, size) + F.col("_o.dy")
    ).drop("_o")


def with_bucket(df: DataFrame, lon: str, lat: str, size: float) -> DataFrame:
    return df.withColumn("_bx", bucket(lon, size)).withColumn("_by", bucket(lat, size))


def contained_pairs(parents: DataFrame, children: DataFrame, half: float, tol: float = 1e-9) -> DataFrame:
    """(parent_id, child_id) where the child's centre lies in the parent's closed extent (centre +/- half).

    ``parents`` and ``children`` have ``id``, ``lon``, ``lat``. A centre on a
    shared edge belongs to both parents.
    """
    size = 2 * half
    p = with_neighbour_buckets(
        parents.select(F.col("id").alias("parent_id"), F.col("lon").alias("plon"), F.col("lat").alias("plat")),
        "plon", "plat", size,
    )
    c = with_bucket(children.select(F.col("id").alias("child_id"), F.col("lon").alias("clon"),
                                    F.col("lat").alias("clat")), "clon", "clat", size)
    j = c.join(p, ["_bx", "_by"])
    inside = (F.abs(F.col("clon") - F.col("plon")) <= half + tol) & (F.abs(F.col("clat") - F.col("plat")) <= half + tol)
    return j.where(inside).select("parent_id", "child_id").distinct()


def nearest_within(points: DataFrame, candidates: DataFrame, box: float, digits: int = 15) -> DataFrame:
    """Per point (``pid``, ``lon``, ``lat``): the candidate (``id``, ``cell_id``, ``lon``, ``lat``) nearest
    by Euclidean distance in degrees among those within ``box`` in both coordinates; ties to the smaller id.
    Distances are compared to ``digits`` decimals. Points without a candidate get NULLs.
    """
    size = box + 10.0**-digits
    p = with_neighbour_buckets(points.select("pid", F.col("lon").alias("plon"), F.col("lat").alias("plat")),
                               "plon", "plat", size)
    c = with_bucket(candidates.select("id", "cell_id", F.col("lon").alias("clon"), F.col("lat").alias("clat")),
                    "clon", "clat", size)
    dx, dy = F.round(F.abs(F.col("clon") - F.col("plon")), digits), F.round(F.abs(F.col("clat") - F.col("plat")), digits)
    j = p.join(c, ["_bx", "_by"]).where((dx <= box) & (dy <= box))
    d = F.round(F.sqrt((F.col("clon") - F.col("plon")) ** 2 + (F.col("clat") - F.col("plat")) ** 2), digits)
    best = j.groupBy("pid").agg(F.min(F.struct(d.alias("distance"), F.col("id"), F.col("cell_id"))).alias("_b"))
    return points.select("pid").join(best, "pid", "left").select(
        "pid", F.col("_b.cell_id").alias("cell_id"), F.col("_b.distance").alias("distance")
    )


def pairs_within(places: DataFrame, km: float, earth_km: float = 6371.0) -> DataFrame:
    """Every two places (``id``, ``lat``, ``lon``) at most ``km`` apart on the globe: id, other, km, both ways round.

    Places are put in cubes of space with sides of ``km``. Neighbours lie in
    the same cube or next to it, also across the date line and the poles.
    """
    y, x = F.radians("lat"), F.radians("lon")
    sides = [F.cos(y) * F.cos(x), F.cos(y) * F.sin(x), F.sin(y)]
    cubes = places.select("id", y.alias("y"), x.alias("x"), *[F.floor(s * earth_km / km).alias(f"_c{i}") for i, s in enumerate(sides)])
    step = F.array(F.lit(-1), F.lit(0), F.lit(1))
    around = cubes.select(F.col("id").alias("other"), F.col("y").alias("oy"), F.col("x").alias("ox"), "_c0", "_c1", "_c2")
    for i in range(3):
        around = around.withColumn("_s", F.explode(step)).withColumn(f"_c{i}", F.col(f"_c{i}") + F.col("_s")).drop("_s")
    half = F.sin((F.col("y") - F.col("oy")) / 2) ** 2 + F.cos("y") * F.cos("oy") * F.sin((F.col("x") - F.col("ox")) / 2) ** 2
    found = cubes.join(around, ["_c0", "_c1", "_c2"]).where("id <> other")
    return found.select("id", "other", (2 * earth_km * F.asin(F.least(F.sqrt(half), F.lit(1.0)))).alias("km")).where(F.col("km") <= km)
