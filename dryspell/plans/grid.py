"""Grid tools: drill-down and drill-up between product grids, station snapping, step inference, zone diagnostics."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dryspell.functions.grid import PRODUCT_RESOLUTION, cell_id_of, product_resolution
from dryspell.functions.names import normalize_var
from dryspell.functions.values import is_finite
from dryspell.operators.gridjoin import contained_pairs, nearest_within
from dryspell.operators.zonal import weight_pairs
from dryspell.operators.zonal import zone_cell_weights as readable_weights
from dryspell.plans import sqltext as sq
from dryspell.sources.tables import read_table, read_tables


def children_of(cells: DataFrame, parent_product="ERA5", child_product="CHIRPS") -> DataFrame:
    """Fine cells whose centres lie in each coarse cell's closed extent (an edge centre has two parents)."""
    half = PRODUCT_RESOLUTION[parent_product] / 2
    parents = cells.where(F.col("source") == parent_product)
    children = cells.where(F.col("source") == child_product)
    return contained_pairs(parents, children, half)


def child_cells(spark: SparkSession, lake_dir: str) -> DataFrame:
    """ERA5 cells paired with the CHIRPS cells inside them."""
    return children_of(read_table(spark, lake_dir, "cells"))


def parents_of(cells: DataFrame, parent_product="ERA5", child_product="CHIRPS") -> DataFrame:
    """Every fine cell with the smallest id among the coarse cells containing it (NULL if none)."""
    pairs = children_of(cells, parent_product, child_product).groupBy("child_id").agg(F.min("parent_id").alias("parent_id"))
    children = cells.where(F.col("source") == child_product).select(F.col("id").alias("child_id"))
    return children.join(pairs, "child_id", "left")


def parent_cell(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The ERA5 cell containing every CHIRPS cell."""
    return parents_of(read_table(spark, lake_dir, "cells"))


def snap_stations(stations: DataFrame, cells: DataFrame, product="CHIRPS", box: float = 0.15) -> DataFrame:
    """Every station with its nearest product cell within ``box`` degrees, and the distance."""
    pts = stations.select(F.col("codigo").alias("pid"), "lon", "lat")
    cand = cells.where(F.col("source") == product).select("id", "cell_id", "lon", "lat")
    return nearest_within(pts, cand, box).withColumnRenamed("pid", "codigo")


def station_nearest_cell(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every gauge station snapped to its nearest CHIRPS cell within 0.15 degrees."""
    return snap_stations(*read_tables(spark, lake_dir, "stations", "cells"))


def _min_step(cells: DataFrame, coord: str) -> DataFrame:
    d = cells.select("source", coord).distinct()
    w = Window.partitionBy("source").orderBy(coord)
    gap = F.col(coord) - F.lag(coord).over(w)
    return d.withColumn("_g", gap).groupBy("source").agg(
        F.min(F.when(F.col("_g") > 0, F.col("_g"))).alias(f"{coord}_step")
    )


def grid_steps(cells: DataFrame) -> DataFrame:
    """Per product: cells, and the smallest positive gap between sorted distinct lon and lat values."""
    n = cells.groupBy("source").agg(F.count("*").alias("cells"))
    return n.join(_min_step(cells, "lon"), "source").join(_min_step(cells, "lat"), "source").select(
        "source", "cells", "lon_step", "lat_step"
    )


def infer_resolution(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each product's grid step inferred from its cell coordinates."""
    return grid_steps(read_table(spark, lake_dir, "cells"))


def make_grid(spark: SparkSession, min_lon: float, min_lat: float, max_lon: float, max_lat: float,
              resolution: float) -> DataFrame:
    """Regular mesh over a box: every cell's column, row, centre, edges and id (``spark.range`` arithmetic).

    Cells start at the box's south-west corner. Only where a side isn't a
    multiple of ``resolution`` does the last column or row reach beyond it.
    """
    nx, ny = (max(0, math.ceil(side / resolution - 1e-6)) for side in (max_lon - min_lon, max_lat - min_lat))
    half = resolution / 2
    g = spark.range(nx * ny).select(
        (F.col("id") % nx).alias("ix"), F.floor(F.col("id") / nx).alias("iy")
    ).select(
        "ix", "iy", (F.lit(min_lon + half) + F.col("ix") * F.lit(resolution)).alias("lon"),
        (F.lit(min_lat + half) + F.col("iy") * F.lit(resolution)).alias("lat"),
    )
    return g.select(
        "ix", "iy", cell_id_of("lon", "lat").alias("cell_id"), "lon", "lat",
        (F.col("lon") - half).alias("min_lon"), (F.col("lon") + half).alias("max_lon"),
        (F.col("lat") - half).alias("min_lat"), (F.col("lat") + half).alias("max_lat"),
    )


def mesh_gaps(cells: DataFrame) -> DataFrame:
    """Per product with a known grid step: the full mesh over its cells' extent, each node marked present or not.

    The mesh of each product is generated from its extent and step
    (``sequence`` + ``explode``, sized by the extent the data spans) and left
    joined to the catalogue's cells on integer node indices. Cells whose centre
    is not on the globe have no node and don't stretch the mesh.
    """
    cells = cells.where(F.col("lon").between(-360, 360) & F.col("lat").between(-90, 90))
    res = product_resolution("source").cast("double")
    ext = cells.groupBy("source").agg(
        F.min("lon").alias("x0"), F.max("lon").alias("x1"), F.min("lat").alias("y0"), F.max("lat").alias("y1")
    ).withColumn("res", res).where(F.col("res").isNotNull())
    nodes = ext.select(
        "source", "x0", "y0", "res",
        F.explode(F.sequence(F.lit(0), F.round((F.col("x1") - F.col("x0")) / F.col("res")).cast("int"))).alias("ix"),
        "y1",
    ).select(
        "source", "x0", "y0", "res", "ix",
        F.explode(F.sequence(F.lit(0), F.round((F.col("y1") - F.col("y0")) / F.col("res")).cast("int"))).alias("iy"),
    )
    placed = cells.join(ext.select("source", "x0", "y0", "res"), "source").select(
        "source", F.round((F.col("lon") - F.col("x0")) / F.col("res")).cast("int").alias("ix"),
        F.round((F.col("lat") - F.col("y0")) / F.col("res")).cast("int").alias("iy"), "id",
    ).groupBy("source", "ix", "iy").agg(F.min("id").alias("cell_ref"))
    out = nodes.join(placed, ["source", "ix", "iy"], "left").select(
        "source", "ix", "iy",
        (F.col("x0") + F.col("ix") * F.col("res")).alias("lon"), (F.col("y0") + F.col("iy") * F.col("res")).alias("lat"),
        "cell_ref",
    )
    return out.select("source", "ix", "iy", cell_id_of("lon", "lat").alias("cell_id"), "lon", "lat", "cell_ref",
                      F.col("cell_ref").isNotNull().alias("present"))


def grid_mesh_gaps(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every node of each product's regular mesh over its cells' extent, marked present in the catalogue or missing."""
    return mesh_gaps(read_table(spark, lake_dir, "cells"))


def zone_cell_weights(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The zone-cell bridge with zone names, types, products, cell ids and areas."""
    zones, cells, zw = read_tables(spark, lake_dir, "zones", "cells", "zone_weights")
    return readable_weights(zones, cells, zw)


def coverage(zones: DataFrame, cells: DataFrame, zone_weights: DataFrame, obs: DataFrame, product="CHIRPS") -> DataFrame:
    """Per zone type and variable: cells the zones need and how many of them have a finite value."""
    pairs = weight_pairs(zone_weights)
    needed = (
        pairs.join(zones.select(F.col("id").alias("zone_id"), "zone_type"), "zone_id")
        .join(cells.where(F.col("source") == product).select(F.col("id").alias("cell_id_ref"), "cell_id"), "cell_id_ref")
        .select("zone_type", "cell_id").distinct()
    )
    rows = obs.where(F.col("ds") == product).select("cell_id", normalize_var("var").alias("var"),
                                                    is_finite("value").alias("ok"))
    variables = rows.select(F.collect_set("var")).scalar()
    with_data = rows.where("ok").select("cell_id", "var").distinct()
    per_type = needed.groupBy("zone_type").agg(F.count("*").alias("cells_needed"))
    have = needed.join(with_data, "cell_id").groupBy("zone_type", "var").agg(F.count("*").alias("cells_with_data"))
    # Every zone type is reported for every variable present (both short lists).
    types_vars = per_type.withColumn("var", F.explode(variables))
    return types_vars.join(have, ["zone_type", "var"], "left").select(
        "zone_type", "var", "cells_needed", F.coalesce("cells_with_data", F.lit(0)).cast("bigint").alias("cells_with_data")
    )


def zone_coverage(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Data-gap diagnosis: needed cells with data per zone type and variable."""
    return coverage(*read_tables(spark, lake_dir, "zones", "cells", "zone_weights", "observations"))


# ---------------------------------------------------------------- reference SQL (DuckDB), compared in the tests

_PAIRS = "(SELECT zone_id, cell_id_ref, max(area_m2) AS area_m2 FROM zone_weights WHERE area_m2 IS NOT NULL GROUP BY ALL)"

ZONE_CELL_WEIGHTS_SQL = f"""
SELECT p.zone_id, z.zone_type, z.nombre, c.source, p.cell_id_ref AS cell_ref, c.cell_id, c.lon, c.lat, p.area_m2
FROM {_PAIRS} p JOIN zones z ON z.id = p.zone_id JOIN cells c ON c.id = p.cell_id_ref
"""

ZONE_COVERAGE_SQL = f"""
WITH need AS (SELECT DISTINCT z.zone_type, c.cell_id FROM {_PAIRS} p JOIN zones z ON z.id = p.zone_id
              JOIN cells c ON c.id = p.cell_id_ref WHERE c.source = 'CHIRPS'),
r AS (SELECT cell_id, {sq.NORM_VAR} AS var, isfinite(CAST(value AS DOUBLE)) IS TRUE AS ok FROM observations WHERE ds = 'CHIRPS'),
v AS (SELECT DISTINCT var FROM r),
has AS (SELECT DISTINCT cell_id, var FROM r WHERE ok),
t AS (SELECT zone_type, count(*) AS cells_needed FROM need GROUP BY zone_type)
SELECT t.zone_type, v.var, t.cells_needed,
  (SELECT count(*) FROM need n JOIN has h ON h.cell_id = n.cell_id WHERE n.zone_type = t.zone_type AND h.var = v.var)
    AS cells_with_data
FROM t CROSS JOIN v
"""

CHILD_CELLS_SQL = """
SELECT p.id AS parent_id, c.id AS child_id FROM cells p JOIN cells c
  ON abs(c.lon - p.lon) <= 0.125 + 1e-9 AND abs(c.lat - p.lat) <= 0.125 + 1e-9
WHERE p.source = 'ERA5' AND c.source = 'CHIRPS'
"""

PARENT_CELL_SQL = f"""
SELECT c.id AS child_id, (SELECT min(k.parent_id) FROM ({CHILD_CELLS_SQL}) k WHERE k.child_id = c.id) AS parent_id
FROM cells c WHERE c.source = 'CHIRPS'
"""

STATION_NEAREST_CELL_SQL = """
WITH j AS (SELECT s.codigo, c.id, c.cell_id, sqrt((c.lon - s.lon) ^ 2 + (c.lat - s.lat) ^ 2) AS distance
           FROM stations s JOIN cells c ON c.source = 'CHIRPS' AND abs(c.lon - s.lon) <= 0.15 AND abs(c.lat - s.lat) <= 0.15),
r AS (SELECT *, row_number() OVER (PARTITION BY codigo ORDER BY distance, id) AS rn FROM j)
SELECT s.codigo, r.cell_id, r.distance FROM stations s LEFT JOIN r ON r.codigo = s.codigo AND r.rn = 1
"""

INFER_RESOLUTION_SQL = """
WITH lo AS (SELECT source, lon - lag(lon) OVER (PARTITION BY source ORDER BY lon) AS g FROM (SELECT DISTINCT source, lon FROM cells)),
la AS (SELECT source, lat - lag(lat) OVER (PARTITION BY source ORDER BY lat) AS g FROM (SELECT DISTINCT source, lat FROM cells))
SELECT n.source, n.cells, (SELECT min(g) FROM lo WHERE lo.source = n.source AND g > 0) AS lon_step,
       (SELECT min(g) FROM la WHERE la.source = n.source AND g > 0) AS lat_step
FROM (SELECT source, count(*) AS cells FROM cells GROUP BY source) n
"""

GRID_MESH_GAPS_SQL = """
WITH k AS (SELECT * FROM cells WHERE lon BETWEEN -360 AND 360 AND lat BETWEEN -90 AND 90),
e AS (SELECT source, min(lon) AS x0, max(lon) AS x1, min(lat) AS y0, max(lat) AS y1,
             CASE source WHEN 'CHIRPS' THEN 0.05 WHEN 'IMERG' THEN 0.1 WHEN 'ERA5_LAND' THEN 0.1 WHEN 'ERA5' THEN 0.25 END AS res
           FROM k GROUP BY source),
n AS (SELECT source, x0, y0, res, unnest(range(0, CAST(round((x1 - x0) / res) AS INTEGER) + 1)) AS ix,
        CAST(round((y1 - y0) / res) AS INTEGER) AS my FROM e WHERE res IS NOT NULL),
nn AS (SELECT source, x0, y0, res, ix, unnest(range(0, my + 1)) AS iy FROM n),
p AS (SELECT c.source, CAST(round((c.lon - e.x0) / e.res) AS INTEGER) AS ix, CAST(round((c.lat - e.y0) / e.res) AS INTEGER) AS iy,
        min(c.id) AS cell_ref FROM k c JOIN e USING (source) WHERE e.res IS NOT NULL GROUP BY ALL)
SELECT nn.source, CAST(nn.ix AS INTEGER) AS ix, CAST(nn.iy AS BIGINT) AS iy,
  printf('%.6f_%.6f', nn.x0 + nn.ix * nn.res, nn.y0 + nn.iy * nn.res) AS cell_id,
  nn.x0 + nn.ix * nn.res AS lon, nn.y0 + nn.iy * nn.res AS lat, p.cell_ref, p.cell_ref IS NOT NULL AS present
FROM nn LEFT JOIN p USING (source, ix, iy)
"""
