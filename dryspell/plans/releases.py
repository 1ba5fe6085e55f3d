"""Monthly releases: what each delivery changes in the zones' drought values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dryspell.functions.classes import SPI_SCALE
from dryspell.functions.values import finite
from dryspell.operators.select import select_series
from dryspell.operators.zonal import zonal_mean
from dryspell.plans import sqltext as sq
from dryspell.plans.maps import AREAS_SQL, zone_areas
from dryspell.plans.upkeep import write_dataset
from dryspell.sources.contracts import OBSERVATION_COLUMNS, SchemaError, check_contract
from dryspell.sources.storage import job_dir, latest_version, next_version_path, reliable_checkpoint
from dryspell.sources.tables import read_tables


def cell_values(rows: DataFrame, product="CHIRPS", var="SPI", scale=3, source="SAT_RAW") -> DataFrame:
    """One value per cell and date of an index: the largest finite one, or null. Other columns or types are refused."""
    report = check_contract(rows, OBSERVATION_COLUMNS, "delivery")
    if report.mismatched:
        raise SchemaError(f"delivery: wrong types: {report.mismatched}")
    kept = select_series(rows, product, var, scale, "M", source).where("cell_id IS NOT NULL")
    return kept.groupBy("cell_id", F.to_date("date").alias("date")).agg(F.max(finite("value")).alias("value"))


def zone_changes(old: DataFrame, new: DataFrame, areas: DataFrame) -> DataFrame:
    """Zone values that differ between two states of the same dates: zone_id, date, change, values and severities."""
    before, after = (zonal_mean(rows, areas, by="date").select("zone_id", "date", F.round("value", 6).alias(name))
                     for rows, name in ((old, "old_value"), (new, "new_value")))
    both = before.join(after, ["zone_id", "date"], "full").where("NOT old_value <=> new_value")
    change = F.when(F.col("old_value").isNull(), "added").when(F.col("new_value").isNull(), "removed").otherwise("revised")
    return both.select(F.col("zone_id").cast("int"), "date", change.alias("change"), "old_value", "new_value",
                       SPI_SCALE.severity("old_value").alias("old_severity"), SPI_SCALE.severity("new_value").alias("new_severity"))


def release(spark: SparkSession, archive: str, delivered: DataFrame, areas: DataFrame) -> DataFrame:
    """Apply one delivery to the newest version of ``archive``, as a new version, and return the zone values it changes.

    The cells and dates of the delivery replace those of the archive. Earlier
    versions stay as they are. ``delivered`` comes from ``cell_values``.
    """
    old = spark.read.parquet(latest_version(spark, archive)[1])
    kept = old.join(delivered.select("cell_id", "date"), ["cell_id", "date"], "left_anti")
    _, path = next_version_path(spark, archive)
    write_dataset(kept.unionByName(delivered), path)
    # Only dates in the delivery can change.
    dates = delivered.select("date").distinct()
    return zone_changes(*[rows.join(dates, "date", "left_semi") for rows in (old, spark.read.parquet(path))], areas)


def releases(spark: SparkSession, obs: DataFrame, updates: DataFrame, areas: DataFrame, root: str) -> DataFrame:
    """Apply all deliveries in number order and report what each one changes; versions and reports are written under ``root``."""
    write_dataset(cell_values(obs), next_version_path(spark, f"{root}/archive")[1])
    # Written apart once, so that each release reads its own delivery only.
    write_dataset(updates, f"{root}/deliveries", partition_by=["delivery"])
    numbers = sorted(r.delivery for r in spark.read.parquet(f"{root}/deliveries").select("delivery").distinct().collect())
    reports = []
    for number in numbers:
        delivered = reliable_checkpoint(cell_values(spark.read.parquet(f"{root}/deliveries/delivery={number}")))
        changes = release(spark, f"{root}/archive", delivered, areas)
        reports.append(f"{root}/reports/{number}")
        write_dataset(changes.select(F.lit(number).cast("int").alias("delivery"), "*"), reports[-1])
    return spark.read.parquet(*reports)


def release_changes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every basin drought value that a delivery adds, changes or removes."""
    obs, updates, cells, weights = read_tables(spark, lake_dir, "observations", "obs_updates", "cells", "zone_weights")
    # Every release reads the areas twice.
    areas = reliable_checkpoint(zone_areas(cells, weights).where("ds = 'CHIRPS'").drop("ds"))
    return releases(spark, obs, updates.drop("received_at"), areas, job_dir(spark, "releases"))


# ---------------------------------------------------------------- reference SQL

_SERIES = "ds = 'CHIRPS' AND upper(trim(var)) = 'SPI' AND source = 'SAT_RAW' AND scale = 3 AND freq = 'M' AND cell_id IS NOT NULL"

RELEASE_CHANGES_SQL = f"""
WITH r AS (SELECT 0 AS n, cell_id, {sq.day('date')} AS date, max({sq.fin('value')}) AS v FROM observations WHERE {_SERIES} GROUP BY ALL
           UNION ALL SELECT delivery, cell_id, {sq.day('date')}, max({sq.fin('value')}) FROM obs_updates WHERE {_SERIES} GROUP BY ALL),
s AS (SELECT n AS stage FROM r UNION SELECT delivery FROM obs_updates),
c AS (SELECT stage, cell_id, date, v FROM r JOIN s ON n <= stage QUALIFY row_number() OVER (PARTITION BY stage, cell_id, date ORDER BY n DESC) = 1),
z AS (SELECT stage, zone_id, date, round(sum(v * area) / sum(area), 6) AS v FROM c JOIN (SELECT * FROM {AREAS_SQL} WHERE ds = 'CHIRPS') USING (cell_id)
      WHERE v IS NOT NULL GROUP BY ALL),
p AS (SELECT stage, lag(stage) OVER (ORDER BY stage) AS previous FROM s),
k AS (SELECT p.*, zone_id, date FROM p, (SELECT DISTINCT zone_id, date FROM z) WHERE previous IS NOT NULL),
d AS (SELECT k.*, a.v AS old, b.v AS new FROM k LEFT JOIN z a ON a.stage = k.previous AND a.zone_id = k.zone_id AND a.date = k.date
      LEFT JOIN z b ON b.stage = k.stage AND b.zone_id = k.zone_id AND b.date = k.date)
SELECT stage AS delivery, zone_id, date, CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'revised' END AS change,
       old AS old_value, new AS new_value, {sq.spi_sev('old')} AS old_severity, {sq.spi_sev('new')} AS new_severity
FROM d WHERE old IS DISTINCT FROM new
"""
