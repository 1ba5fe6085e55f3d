"""Droughts as connected areas that move over the map from month to month."""

from __future__ import annotations

from itertools import product as combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dryspell.functions.names import month_start
from dryspell.functions.values import finite
from dryspell.operators.components import components
from dryspell.operators.select import select_series
from dryspell.plans import sqltext as sq
from dryspell.sources.storage import reliable_checkpoint
from dryspell.sources.tables import read_table

#: A place in space and time is one number: month, row and column with 20 bits for each of the last two.
_ROW, _MONTH = 1 << 20, 1 << 40
#: Half of the 26 places around one; the other half see it as their neighbour.
_NEXT = [m * _MONTH + r * _ROW + c for m, r, c in combinations((-1, 0, 1), repeat=3) if (m, r, c) > (0, 0, 0)]


def connected_droughts(obs: DataFrame, dry: float = -1.0, step: float = 0.05, product="CHIRPS", var="SPI", scale=3, source="SAT_RAW") -> DataFrame:
    """One row per drought: all dry cells that touch in space (corners too) or follow each other in time.

    A cell is dry in a month if its mean index is below ``dry``. ``step`` is
    the grid's cell size in degrees. Cells without coordinates are left out.
    A drought of any extent is found by joins, never gathered in one task.
    """
    rows = select_series(obs, product, var, scale, "M", source).where("cell_id IS NOT NULL")
    months = rows.groupBy("cell_id", month_start("date").alias("month")).agg(
        F.round(F.avg(finite("value")), 3).alias("value"), *[F.min(finite(c)).alias(c) for c in ("lat", "lon")])
    of_cell = Window.partitionBy("cell_id")
    places = months.select("cell_id", "month", "value", *[F.floor(F.min(c).over(of_cell) / step).alias(c) for c in ("lat", "lon")])
    at = (F.year("month") * 12 + F.month("month")) * F.lit(_MONTH) + (F.col("lat") + _ROW // 2) * _ROW + F.col("lon") + _ROW // 2
    cells = reliable_checkpoint(places.where(F.col("value") < dry).select("cell_id", "month", "value", at.alias("node")).where("node IS NOT NULL"))

    nodes = cells.select("node").distinct()
    links = nodes.select(F.col("node").alias("a"), F.explode(F.array(*[F.col("node") + n for n in _NEXT])).alias("b"))
    links = links.join(nodes.select(F.col("node").alias("b")), "b")
    cells = cells.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))

    by_month = cells.groupBy("component", "month").agg(
        F.count("*").alias("n"), F.min("cell_id").alias("cell"), F.min("value").alias("low"), F.sum("value").alias("sum"))
    out = by_month.groupBy("component").agg(
        F.min(F.struct("month", "cell")).alias("first"), F.max(F.struct("month", "cell")).alias("last"), F.sum("n").alias("cell_months"),
        F.min(F.struct((-F.col("n")).alias("n"), "month")).alias("peak"), F.min("low").alias("lowest"), F.sum("sum").alias("sum"))
    extent = cells.groupBy("component").agg(F.count_distinct("cell_id").alias("cells"))
    return out.join(extent, "component").select(
        F.col("first.month").alias("start"), F.col("first.cell").alias("first_cell"), F.col("last.month").alias("end"),
        F.col("last.cell").alias("last_cell"), "cells", "cell_months", F.col("peak.month").alias("peak_month"),
        (-F.col("peak.n")).alias("peak_cells"), "lowest", (F.col("sum") / F.col("cell_months")).alias("mean"))


def drought_episodes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Where and when each connected drought began, how far it spread and how it ended."""
    return connected_droughts(read_table(spark, lake_dir, "observations"))


# ---------------------------------------------------------------- reference SQL

DROUGHT_EPISODES_SQL = f"""
WITH RECURSIVE m AS (SELECT cell_id, {sq.month_of('date')} AS month, round(avg({sq.fin('value')}), 3) AS v, min(lat) AS lat, min(lon) AS lon
           FROM observations WHERE ds = 'CHIRPS' AND upper(trim(var)) = 'SPI' AND source = 'SAT_RAW' AND scale = 3 AND freq = 'M' AND cell_id IS NOT NULL GROUP BY ALL),
p AS (SELECT cell_id, floor(min(lat) / 0.05) AS y, floor(min(lon) / 0.05) AS x FROM m GROUP BY ALL),
c AS (SELECT row_number() OVER (ORDER BY month, cell_id) AS id, * FROM (SELECT cell_id, month, v, y, x, year(month) * 12 + month(month) AS t
      FROM m JOIN p USING (cell_id) WHERE v < -1 AND y IS NOT NULL AND x IS NOT NULL)),
r AS (SELECT id, id AS other FROM c
      UNION SELECT r.id, b.id FROM r JOIN c a ON a.id = r.other JOIN c b ON abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1 AND abs(a.t - b.t) <= 1),
e AS (SELECT c.*, g FROM c JOIN (SELECT id, min(other) AS g FROM r GROUP BY ALL) USING (id)),
n AS (SELECT g, month, count(*) AS n, min(cell_id) AS cell FROM e GROUP BY ALL)
SELECT min(month) AS start, (SELECT cell FROM n WHERE n.g = e.g ORDER BY month LIMIT 1) AS first_cell, max(month) AS "end",
       (SELECT cell FROM n WHERE n.g = e.g ORDER BY month DESC LIMIT 1) AS last_cell, count(DISTINCT cell_id) AS cells, count(*) AS cell_months,
       (SELECT month FROM n WHERE n.g = e.g ORDER BY n DESC, month LIMIT 1) AS peak_month, (SELECT max(n) FROM n WHERE n.g = e.g) AS peak_cells,
       min(v) AS lowest, avg(v) AS mean
FROM e GROUP BY g
"""
