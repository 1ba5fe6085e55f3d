"""Seasonal forecasts: series, aligned maps, severity shares, zone statistics and rainfall anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dryspell.functions.classes import SPI_SCALE, drought_category
from dryspell.functions.colors import diverging_color
from dryspell.functions.grid import lat_of_id, lon_of_id
from dryspell.functions.names import is_monthly, month_start, var_is
from dryspell.functions.values import finite
from dryspell.operators.select import select_series
from dryspell.operators.sizing import broadcast_if_small
from dryspell.operators.windows import rolling_total, top1
from dryspell.operators.zonal import cell_weights, zonal_mean
from dryspell.plans import sqltext as sq
from dryspell.plans.history import CELL_SERIES_SQL, index_series
from dryspell.sources.storage import reliable_checkpoint
from dryspell.sources.tables import read_table, read_tables

BANDS = ("q1", "q3", "iqr_min", "iqr_max")
CLIMATOLOGY_YEARS = (1991, 2020)


def merge_forecast_keys(fc: DataFrame, var: str | None = None, scale: int | None = None) -> DataFrame:
    """One row per (issued_at, cell_id, var, scale, horizon).

    Value and bands become the mean of their finite values (NULL if none),
    ``date`` the earliest date, lon and lat the mean, ``n_rows`` the count.
    """
    if var is not None:
        fc = fc.where(F.col("var") == F.lit(var))
    if scale is not None:
        fc = fc.where(F.col("scale") == F.lit(scale))
    return fc.groupBy("issued_at", "cell_id", "var", "scale", "horizon").agg(
        F.to_date(F.min("date")).alias("date"),
        F.avg("lon").alias("lon"),
        F.avg("lat").alias("lat"),
        F.avg(finite("value")).alias("value"),
        *[F.avg(finite(b)).alias(b) for b in BANDS],
        F.count("*").alias("n_rows"),
    )


def target_month(issued_at, horizon) -> F.Column:
    """First day of the month ``horizon`` months after the issue month."""
    return F.add_months(F.trunc(F.to_date(issued_at), "month"), horizon)


# ---------------------------------------------------------------- series


def forecast_trajectories(fc: DataFrame, var="SPI", scale=3) -> DataFrame:
    """Per issue, cell and horizon: merged value and bands with the target month."""
    m = merge_forecast_keys(fc, var, scale)
    return m.select(
        "issued_at", "cell_id", "horizon", target_month("issued_at", "horizon").alias("target_month"),
        "value", *BANDS,
    )


def forecast_series(spark: SparkSession, lake_dir: str) -> DataFrame:
    """SPI-3 forecast trajectory of every cell for every issue."""
    return forecast_trajectories(read_table(spark, lake_dir, "forecasts"))


# ---------------------------------------------------------------- aligned maps


def aligned_forecast(fc: DataFrame, var="SPI", scale=3, horizon=3) -> DataFrame:
    """Per issue and cell, the forecast for the month ``horizon`` months after the issue.

    Among rows dated in that target month, the one whose horizon is closest
    to ``horizon`` (ties to the smaller); an issue with no row in its target
    month falls back to the rows of horizon ``horizon``. The per-issue check is
    a small aggregate joined back; the per-cell choice is a ``min(struct)``
    hash aggregate.
    """
    m = merge_forecast_keys(fc, var, scale).withColumn("target_month", target_month("issued_at", F.lit(horizon)))
    m = m.withColumn("in_target", F.trunc("date", "month") == F.col("target_month"))
    issue_mode = m.groupBy("issued_at").agg(F.max(F.coalesce("in_target", F.lit(False))).alias("aligned"))
    cand = m.join(broadcast_if_small(issue_mode), "issued_at").where(
        F.when(F.col("aligned"), F.col("in_target")).otherwise(F.col("horizon") == F.lit(horizon))
    )
    best = top1(
        cand,
        ["issued_at", "cell_id"],
        [F.abs(F.col("horizon") - F.lit(horizon)), F.col("horizon")],
        ["horizon", "value", "lat", "lon", "target_month"] + list(BANDS),
    )
    return best.withColumnRenamed("horizon", "used_horizon")


def forecast_maps(fc: DataFrame, var="SPI", scale=3, horizon=3) -> DataFrame:
    """Aligned forecast map per issue with drought classes."""
    a = aligned_forecast(fc, var, scale, horizon).withColumn("severity", SPI_SCALE.severity("value"))
    return a.select(
        "issued_at", "cell_id", "used_horizon", "value", drought_category("severity").alias("category"), "severity"
    )


def forecast_map(spark: SparkSession, lake_dir: str) -> DataFrame:
    """SPI-3 forecast map per issue for the month three months ahead."""
    return forecast_maps(read_table(spark, lake_dir, "forecasts"))


def _pct(c: str) -> F.Column:
    return F.bround(F.lit(100.0) * F.col(c) / F.col("cells"), 1).alias(f"{c}_pct")


def severity_shares(maps: DataFrame) -> DataFrame:
    """Per issue: cells in severe (5-6), moderate (4) and normal (0-3) classes, missing ones, and percentages."""
    sev = F.col("severity")
    counts = maps.groupBy("issued_at").agg(
        F.count("*").alias("cells"),
        F.count_if(sev.isin(5, 6)).alias("severe"),
        F.count_if(sev == 4).alias("moderate"),
        F.count_if(sev.between(0, 3)).alias("normal"),
        F.count_if(sev.isNull()).alias("missing"),
    )
    return counts.select("issued_at", "cells", "severe", "moderate", "normal", "missing",
                         *[_pct(c) for c in ("severe", "moderate", "normal")])


def forecast_severity_shares(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per forecast issue, how many cells fall in severe, moderate and normal drought."""
    return severity_shares(forecast_maps(read_table(spark, lake_dir, "forecasts")))


# ---------------------------------------------------------------- zones


def _issue_zone_grid(issues: DataFrame, zones: DataFrame) -> DataFrame:
    """Every issue paired with every zone: the zone list (a fixed, small table) attached to each issue."""
    zone_list = zones.select(F.collect_list(F.struct(F.col("id").alias("zone_id"), "nombre")).alias("z")).scalar()
    return issues.withColumn("_z", zone_list).select("issued_at", F.explode("_z").alias("_z")).select(
        "issued_at", "_z.zone_id", "_z.nombre"
    )


def forecast_zone_maps(fc, cells, zone_weights, zones, var="SPI", scale=3, horizon=3, product="CHIRPS") -> DataFrame:
    """Per issue and every zone: area-weighted forecast at a fixed horizon, rounded to 4 places, classed."""
    m = merge_forecast_keys(fc, var, scale)
    weights = cell_weights(cells, zone_weights, product)
    z = zonal_mean(m.where(F.col("horizon") == F.lit(horizon)).select("issued_at", "cell_id", "value"), weights,
                   by="issued_at")
    grid = _issue_zone_grid(m.select("issued_at").distinct(), zones)
    out = (
        grid.join(z, ["issued_at", "zone_id"], "left")
        .withColumn("value", F.round("value", 4))
        .withColumn("cell_count", F.coalesce("cell_count", F.lit(0)).cast("bigint"))
        .withColumn("severity", SPI_SCALE.severity("value"))
    )
    return out.select(
        "issued_at", F.col("zone_id").cast("int"), "nombre", "value", "cell_count",
        drought_category("severity").alias("category"), "severity",
    )


def forecast_zone_map(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Area-weighted SPI-3 forecast per zone and issue at horizon 3, every zone listed."""
    return forecast_zone_maps(*read_tables(spark, lake_dir, "forecasts", "cells", "zone_weights", "zones"))


def forecast_zone_trajectories(fc, cells, zone_weights, var="SPI", scale=3, product="CHIRPS") -> DataFrame:
    """Per issue, zone and horizon: area-weighted value and bands (a NULL band counts 0)."""
    m = merge_forecast_keys(fc, var, scale)
    weights = cell_weights(cells, zone_weights, product)
    z = zonal_mean(m.select("issued_at", "horizon", "cell_id", "value", *BANDS), weights,
                   by=["issued_at", "horizon"], extra=BANDS)
    return z.select(
        "issued_at", F.col("zone_id").cast("int"), "horizon", target_month("issued_at", "horizon").alias("target_month"),
        "value", *BANDS, "cell_count",
    )


def forecast_zone_series(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per issue and zone, the area-weighted SPI-3 forecast and bands by horizon."""
    return forecast_zone_trajectories(*read_tables(spark, lake_dir, "forecasts", "cells", "zone_weights"))


# ---------------------------------------------------------------- climatology and anomalies


def monthly_precip(obs: DataFrame, product="CHIRPS", source="SAT_RAW", coords: tuple[str, ...] = ()) -> DataFrame:
    """Per cell and month (first day): mean of finite monthly precipitation values; empty months absent.

    ``coords`` names columns whose smallest value comes along.
    """
    rows = obs.where(
        (F.col("ds") == F.lit(product)) & (F.col("source") == F.lit(source)) & var_is("var", "precip")
        & is_monthly("freq") & F.col("cell_id").isNotNull()
    )
    return (
        rows.select("cell_id", month_start("date").alias("month"), finite("value").alias("v"), *coords)
        .where(F.col("v").isNotNull())
        .groupBy("cell_id", "month")
        .agg(F.avg("v").alias("value"), *[F.min(c).alias(c) for c in coords])
    )


def rolling_precip(obs: DataFrame, months: int = 3, product="CHIRPS", source="SAT_RAW") -> DataFrame:
    """Rolling ``months``-row precipitation totals per cell over its monthly record."""
    return rolling_total(monthly_precip(obs, product, source), months).select("cell_id", "month", "total")


def rolling_precip_total(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rolling 3-month rainfall totals of every CHIRPS cell."""
    return rolling_precip(read_table(spark, lake_dir, "observations"))


def _clim_stats(totals: DataFrame, by, coords: tuple[str, ...] = ()) -> DataFrame:
    n = F.count("total")
    return totals.groupBy(*by).agg(
        F.avg("total").alias("mean"),
        F.when(n == 1, F.lit(0.0)).otherwise(F.stddev_samp("total")).alias("std"),
        n.alias("years"), *[F.min(c).alias(c) for c in coords],
    )


def climatology(obs: DataFrame, months: int = 3, years=CLIMATOLOGY_YEARS, product="CHIRPS", source="SAT_RAW") -> DataFrame:
    """Per cell and calendar month: mean, sample std (0 for one year) and count of rolling totals ending in ``years``."""
    t = rolling_precip(obs, months, product, source)
    t = t.where(F.year("month").between(years[0], years[1])).withColumn("m", F.month("month"))
    return _clim_stats(t, ["cell_id", "m"]).withColumnRenamed("m", "month").select(
        "cell_id", F.col("month").cast("int"), "mean", "std", "years"
    )


def precip_climatology(spark: SparkSession, lake_dir: str) -> DataFrame:
    """3-month rainfall climatology 1991-2020 of every CHIRPS cell and calendar month."""
    return climatology(read_table(spark, lake_dir, "observations"))


def forecast_anomalies(fc: DataFrame, obs: DataFrame, var="SPI", scale=3, horizon=3, months=3,
                       years=CLIMATOLOGY_YEARS, product="CHIRPS", source="SAT_RAW") -> DataFrame:
    """Rainfall anomaly in mm = aligned forecast SPI x climatology spread of the target month.

    The climatology years shift with the target (a target in the next year
    moves 1991-2020 to 1992-2021). Rolling totals are computed once and
    joined to the few distinct (calendar month, shift) pairs the issues need.
    Cells without a climatology of their own match by coordinates rounded to
    4 places.
    """
    a = aligned_forecast(fc, var, scale, horizon)
    a = a.withColumn("m", F.month("target_month")).withColumn(
        "shift", F.year("target_month") - F.year("issued_at")
    )
    # The (calendar month, year shift) pairs depend on the issue dates only:
    # read from the issue column, not from the aligned forecasts.
    issues = fc.where((F.col("var") == F.lit(var)) & (F.col("scale") == F.lit(scale))).select("issued_at").distinct()
    tm = target_month("issued_at", F.lit(horizon))
    needs = broadcast_if_small(
        issues.select(F.month(tm).alias("m"), (F.year(tm) - F.year("issued_at")).alias("shift")).distinct()
    )
    # The cells' coordinates come along with their rainfall, so the archive is read once.
    rain = monthly_precip(obs, product, source, ("lat", "lon"))
    totals = rolling_total(rain, months).withColumn("m", F.month("month"))
    t = totals.join(needs, "m").where(
        F.year("month").between(F.lit(years[0]) + F.col("shift"), F.lit(years[1]) + F.col("shift"))
    )
    # Small (cells x calendar months x shifts) and read twice below: checkpointed once.
    clim = reliable_checkpoint(_clim_stats(t, ["cell_id", "m", "shift"], ("lat", "lon")))
    lat, lon = F.coalesce("lat", lat_of_id("cell_id")), F.coalesce("lon", lon_of_id("cell_id"))
    by_coord = (
        clim.groupBy(F.round(lat, 4).alias("rlat"), F.round(lon, 4).alias("rlon"), "m", "shift")
        .agg(F.avg("mean").alias("c_mean"), F.avg("std").alias("c_std"), F.max("years").alias("c_years"))
    )
    out = (
        a.join(clim.drop("lat", "lon"), ["cell_id", "m", "shift"], "left")
        .withColumn("rlat", F.round("lat", 4))
        .withColumn("rlon", F.round("lon", 4))
        .join(by_coord, ["rlat", "rlon", "m", "shift"], "left")
    )
    own = F.col("years").isNotNull()
    return out.select(
        "issued_at", "cell_id", "target_month", "used_horizon", "value",
        F.when(own, F.col("mean")).otherwise(F.col("c_mean")).alias("clim_mean"),
        F.when(own, F.col("std")).otherwise(F.col("c_std")).alias("clim_std"),
        F.coalesce(F.when(own, F.col("years")).otherwise(F.col("c_years")), F.lit(0)).cast("bigint").alias("clim_years"),
    ).withColumn("anomaly_mm", F.col("value") * F.col("clim_std"))


def forecast_anomaly(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Forecast rainfall anomaly in mm per issue and cell (SPI-3, three months ahead)."""
    fc, obs = read_tables(spark, lake_dir, "forecasts", "observations")
    return forecast_anomalies(fc, obs)


def anomaly_color_map(anomalies: DataFrame) -> DataFrame:
    """Diverging red-blue colour of each anomaly, scaled by the issue's largest finite magnitude."""
    a = anomalies.withColumn("_a", finite("anomaly_mm"))
    mags = a.groupBy("issued_at").agg(F.max(F.abs("_a")).alias("_m")).withColumn(
        "_m", F.when(F.col("_m") == 0, F.lit(1.0)).otherwise(F.col("_m"))
    )
    out = a.join(broadcast_if_small(mags), "issued_at", "left")
    return out.select("issued_at", "cell_id", "anomaly_mm", diverging_color("_a", "_m").alias("color"))


def anomaly_colors(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Forecast rainfall anomalies coloured on a diverging scale per issue."""
    return anomaly_color_map(forecast_anomaly(spark, lake_dir))


# ---------------------------------------------------------------- issue catalogue and diagnostics


def horizon_targets(fc: DataFrame) -> DataFrame:
    """Per issue and horizon: the target month the rows carry most often (ties earlier) and its share."""
    counts = fc.groupBy("issued_at", "horizon", month_start("date").alias("month")).agg(F.count("*").alias("n"))
    best = counts.groupBy("issued_at", "horizon").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("month").alias("month"), F.col("n").alias("n"))).alias("b"),
        F.sum("n").alias("rows"),
    )
    return best.select(
        "issued_at", "horizon", F.col("b.month").alias("target_month"), F.col("rows").cast("bigint"),
        (F.col("b.n") / F.col("rows")).alias("share"),
    )


def horizon_calendar(spark: SparkSession, lake_dir: str) -> DataFrame:
    """For every issue and horizon, the target month the forecast rows actually carry."""
    return horizon_targets(read_table(spark, lake_dir, "forecasts"))


def issue_catalogue(fc: DataFrame) -> DataFrame:
    """Issues newest first with rows, cells, variables and horizons; rank 1 is current.

    The rank is a window over the per-issue aggregate, one row per monthly
    issue, so its single partition stays small.
    """
    # One row per cell first, with its few variables and horizons: rows needn't be copied for each distinct count.
    cells = fc.groupBy("issued_at", "cell_id").agg(
        F.count("*").alias("n"), *[F.sort_array(F.collect_set(c)).alias(c) for c in ("var", "horizon")])
    per = cells.groupBy("issued_at").agg(
        F.sum("n").alias("rows"),
        F.count("cell_id").alias("cells"),
        *[F.size(F.array_distinct(F.flatten(F.collect_set(c)))).cast("long").alias(name)
          for c, name in (("var", "variables"), ("horizon", "horizons"))],
    )
    ranked = per.withColumn("rank", F.row_number().over(Window.orderBy(F.col("issued_at").desc())))
    return ranked.select("issued_at", "rows", "cells", "variables", "horizons", F.col("rank").cast("int"),
                         (F.col("rank") == 1).alias("is_current"))


def forecast_issues(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Forecast issues newest first, with their size and the current one marked."""
    return issue_catalogue(read_table(spark, lake_dir, "forecasts"))


def historical_index_spread(obs: DataFrame, product="CHIRPS", var="SPI", scale=3, years=CLIMATOLOGY_YEARS,
                            max_abs: float = 50.0) -> DataFrame:
    """Sample std of the per-date index means per cell and calendar month; NULL below two dates."""
    rows = select_series(obs, product, var, scale).where(F.col("cell_id").isNotNull())
    rows = rows.withColumn("d", F.to_date("date")).where(F.year("d").between(years[0], years[1]))
    v = finite("value")
    per = (
        rows.select("cell_id", "d", F.when(F.abs(v) <= max_abs, v).alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy("cell_id", "d")
        .agg(F.avg("v").alias("v"))
    )
    return per.groupBy("cell_id", F.month("d").cast("int").alias("month")).agg(
        F.count("*").alias("n"), F.stddev_samp("v").alias("std")
    ).withColumn("std", F.when(F.col("n") >= 2, F.col("std")))


def index_spread(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Sample spread of the historical SPI-3 per cell and calendar month, 1991-2020."""
    return historical_index_spread(read_table(spark, lake_dir, "observations"))


# ---------------------------------------------------------------- reference SQL (DuckDB), compared in the tests

_MERGED = f"""(SELECT issued_at, cell_id, var, scale, horizon, min({sq.day('date')}) AS date, avg(lon) AS lon,
  avg(lat) AS lat, avg({sq.fin('value')}) AS value, avg({sq.fin('q1')}) AS q1, avg({sq.fin('q3')}) AS q3,
  avg({sq.fin('iqr_min')}) AS iqr_min, avg({sq.fin('iqr_max')}) AS iqr_max
  FROM forecasts WHERE var = 'SPI' AND scale = 3 GROUP BY issued_at, cell_id, var, scale, horizon)"""

_TARGET = "CAST(date_trunc('month', issued_at) + to_months({h}) AS DATE)"

_ALIGNED = f"""(WITH m AS (SELECT *, {_TARGET.format(h=3)} AS target_month FROM {_MERGED}),
  t AS (SELECT *, date_trunc('month', date) = target_month AS in_target FROM m),
  iss AS (SELECT issued_at, bool_or(in_target) AS aligned FROM t GROUP BY issued_at),
  c AS (SELECT t.* FROM t JOIN iss USING (issued_at) WHERE CASE WHEN aligned THEN in_target ELSE horizon = 3 END),
  r AS (SELECT *, row_number() OVER (PARTITION BY issued_at, cell_id ORDER BY abs(horizon - 3), horizon) AS rn FROM c)
  SELECT issued_at, cell_id, horizon AS used_horizon, value, lat, lon, target_month FROM r WHERE rn = 1)"""

FORECAST_SERIES_SQL = f"""
SELECT issued_at, cell_id, horizon, {_TARGET.format(h='horizon')} AS target_month, value, q1, q3, iqr_min, iqr_max
FROM {_MERGED}
"""

FORECAST_MAP_SQL = f"""
SELECT issued_at, cell_id, used_horizon, value, {sq.category(sq.spi_sev('value'))} AS category,
       {sq.spi_sev('value')} AS severity FROM {_ALIGNED}
"""

FORECAST_SEVERITY_SHARES_SQL = f"""
WITH a AS (SELECT issued_at, {sq.spi_sev('value')} AS s FROM {_ALIGNED}),
c AS (SELECT issued_at, count(*) AS cells, count(*) FILTER (WHERE s IN (5, 6)) AS severe,
        count(*) FILTER (WHERE s = 4) AS moderate, count(*) FILTER (WHERE s BETWEEN 0 AND 3) AS normal,
        count(*) FILTER (WHERE s IS NULL) AS missing FROM a GROUP BY issued_at)
SELECT *, round_even(100.0 * severe / cells, 1) AS severe_pct, round_even(100.0 * moderate / cells, 1) AS moderate_pct,
       round_even(100.0 * normal / cells, 1) AS normal_pct FROM c
"""

FORECAST_ZONE_MAP_SQL = f"""
WITH w AS {sq.CHIRPS_WEIGHTS},
m AS (SELECT * FROM {_MERGED}),
z AS (SELECT m.issued_at, w.zone_id, sum(m.value * w.area) / sum(w.area) AS value, count(*) AS cell_count
      FROM m JOIN w USING (cell_id) WHERE m.horizon = 3 AND m.value IS NOT NULL GROUP BY m.issued_at, w.zone_id),
g AS (SELECT i.issued_at, zones.id AS zone_id, zones.nombre FROM (SELECT DISTINCT issued_at FROM m) i CROSS JOIN zones),
o AS (SELECT g.issued_at, g.zone_id, g.nombre, round(z.value, 4) AS value, coalesce(z.cell_count, 0) AS cell_count
      FROM g LEFT JOIN z USING (issued_at, zone_id))
SELECT *, {sq.category(sq.spi_sev('value'))} AS category, {sq.spi_sev('value')} AS severity FROM o
"""

FORECAST_ZONE_SERIES_SQL = f"""
WITH w AS {sq.CHIRPS_WEIGHTS},
m AS (SELECT * FROM {_MERGED} WHERE value IS NOT NULL)
SELECT m.issued_at, w.zone_id, m.horizon, {_TARGET.format(h='m.horizon')} AS target_month,
  sum(m.value * w.area) / sum(w.area) AS value,
  sum(coalesce(m.q1 * w.area, 0)) / sum(w.area) AS q1, sum(coalesce(m.q3 * w.area, 0)) / sum(w.area) AS q3,
  sum(coalesce(m.iqr_min * w.area, 0)) / sum(w.area) AS iqr_min,
  sum(coalesce(m.iqr_max * w.area, 0)) / sum(w.area) AS iqr_max, count(*) AS cell_count
FROM m JOIN w USING (cell_id) GROUP BY m.issued_at, w.zone_id, m.horizon
"""

_MONTHLY_PRECIP = f"""(SELECT cell_id, {sq.month_of('date')} AS month, avg({sq.fin('value')}) AS value
  FROM observations WHERE ds = 'CHIRPS' AND source = 'SAT_RAW' AND {sq.IS_PRECIP} AND {sq.MONTHLY}
  AND cell_id IS NOT NULL AND isfinite(CAST(value AS DOUBLE)) GROUP BY cell_id, month)"""

_TOTALS = f"""(SELECT * FROM (SELECT cell_id, month,
  sum(value) OVER (PARTITION BY cell_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS total,
  count(value) OVER (PARTITION BY cell_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS k
  FROM {_MONTHLY_PRECIP}) WHERE k = 3)"""

ROLLING_PRECIP_TOTAL_SQL = f"SELECT cell_id, month, total FROM {_TOTALS}"

PRECIP_CLIMATOLOGY_SQL = f"""
SELECT cell_id, CAST(month(month) AS INTEGER) AS month, avg(total) AS mean,
  CASE WHEN count(total) = 1 THEN 0.0 ELSE stddev_samp(total) END AS std, count(total) AS years
FROM {_TOTALS} WHERE year(month) BETWEEN 1991 AND 2020 GROUP BY cell_id, month(month)
"""

HORIZON_CALENDAR_SQL = f"""
WITH c AS (SELECT issued_at, horizon, {sq.month_of('date')} AS month, count(*) AS n FROM forecasts
           GROUP BY issued_at, horizon, month),
r AS (SELECT *, row_number() OVER (PARTITION BY issued_at, horizon ORDER BY n DESC, month) AS rn,
        sum(n) OVER (PARTITION BY issued_at, horizon) AS rows FROM c)
SELECT issued_at, horizon, month AS target_month, CAST(rows AS BIGINT) AS rows, n / rows AS share FROM r WHERE rn = 1
"""

FORECAST_ISSUES_SQL = """
WITH p AS (SELECT issued_at, count(*) AS rows, count(DISTINCT cell_id) AS cells, count(DISTINCT var) AS variables,
           count(DISTINCT horizon) AS horizons FROM forecasts GROUP BY issued_at)
SELECT *, CAST(row_number() OVER (ORDER BY issued_at DESC) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY issued_at DESC) = 1 AS is_current FROM p
"""

INDEX_SPREAD_SQL = f"""
WITH r AS (SELECT cell_id, {sq.day('date')} AS d, {sq.fin('value')} AS v FROM observations
           WHERE ds = 'CHIRPS' AND upper(trim(var)) = 'SPI' AND scale = 3 AND cell_id IS NOT NULL),
p AS (SELECT cell_id, d, avg(v) AS v FROM r WHERE year(d) BETWEEN 1991 AND 2020 AND abs(v) <= 50 GROUP BY cell_id, d)
SELECT cell_id, CAST(month(d) AS INTEGER) AS month, count(*) AS n,
       CASE WHEN count(*) >= 2 THEN stddev_samp(v) END AS std FROM p GROUP BY cell_id, month(d)
"""

FORECAST_ANOMALY_SQL = f"""
WITH a AS (SELECT *, month(target_month) AS m, year(target_month) - year(issued_at) AS shift FROM {_ALIGNED}),
need AS (SELECT DISTINCT m, shift FROM a),
t AS (SELECT t.cell_id, need.m, need.shift, t.total FROM {_TOTALS} t JOIN need ON month(t.month) = need.m
      WHERE year(t.month) BETWEEN 1991 + need.shift AND 2020 + need.shift),
clim AS (SELECT cell_id, m, shift, avg(total) AS mean,
           CASE WHEN count(total) = 1 THEN 0.0 ELSE stddev_samp(total) END AS std, count(total) AS years
         FROM t GROUP BY cell_id, m, shift),
coords AS (SELECT cell_id, coalesce(min(lat), TRY_CAST(split_part(cell_id, '_', 2) AS DOUBLE)) AS lat,
             coalesce(min(lon), TRY_CAST(split_part(cell_id, '_', 1) AS DOUBLE)) AS lon
           FROM observations WHERE ds = 'CHIRPS' AND cell_id IS NOT NULL GROUP BY cell_id),
bc AS (SELECT round(coords.lat, 4) AS rlat, round(coords.lon, 4) AS rlon, m, shift, avg(mean) AS mean,
         avg(std) AS std, max(years) AS years FROM clim JOIN coords USING (cell_id) GROUP BY ALL)
SELECT a.issued_at, a.cell_id, a.target_month, a.used_horizon, a.value,
  CASE WHEN c.years IS NOT NULL THEN c.mean ELSE bc.mean END AS clim_mean,
  CASE WHEN c.years IS NOT NULL THEN c.std ELSE bc.std END AS clim_std,
  coalesce(CASE WHEN c.years IS NOT NULL THEN c.years ELSE bc.years END, 0) AS clim_years,
  a.value * CASE WHEN c.years IS NOT NULL THEN c.std ELSE bc.std END AS anomaly_mm
FROM a LEFT JOIN clim c ON c.cell_id = a.cell_id AND c.m = a.m AND c.shift = a.shift
LEFT JOIN bc ON bc.rlat = round(a.lat, 4) AND bc.rlon = round(a.lon, 4) AND bc.m = a.m AND bc.shift = a.shift
"""


def zonal_anomalies(anomalies: DataFrame, cells: DataFrame, zone_weights: DataFrame, zones: DataFrame,
                    product: str = "CHIRPS") -> DataFrame:
    """Per issue and zone: area-weighted rainfall anomaly and forecast SPI over cells with a finite anomaly."""
    weights = cell_weights(cells, zone_weights, product)
    a = anomalies.select("issued_at", "target_month", "cell_id", finite("anomaly_mm").alias("anomaly_mm"),
                         finite("value").alias("spi"))
    z = zonal_mean(a, weights, by=["issued_at", "target_month"], value="anomaly_mm", extra=("spi",))
    names = broadcast_if_small(zones.select(F.col("id").alias("zone_id"), "nombre"))
    return z.join(names, "zone_id", "left").select(
        "issued_at", F.col("zone_id").cast("int"), "nombre", "target_month", "anomaly_mm", "spi", "cell_count"
    )


def zone_forecast_anomaly(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Area-weighted forecast rainfall anomaly (mm) per zone and issue, three months ahead."""
    fc, obs, cells, zw, zones = read_tables(spark, lake_dir, "forecasts", "observations", "cells", "zone_weights", "zones")
    return zonal_anomalies(forecast_anomalies(fc, obs), cells, zw, zones)


ZONE_FORECAST_ANOMALY_SQL = f"""
WITH a AS ({FORECAST_ANOMALY_SQL}),
w AS {sq.CHIRPS_WEIGHTS},
f AS (SELECT issued_at, target_month, cell_id, {sq.fin('anomaly_mm')} AS anomaly_mm, {sq.fin('value')} AS spi FROM a),
z AS (SELECT f.issued_at, w.zone_id, f.target_month, sum(f.anomaly_mm * w.area) / sum(w.area) AS anomaly_mm,
        sum(coalesce(f.spi * w.area, 0)) / sum(w.area) AS spi, count(*) AS cell_count
      FROM f JOIN w USING (cell_id) WHERE f.anomaly_mm IS NOT NULL GROUP BY f.issued_at, w.zone_id, f.target_month)
SELECT z.issued_at, z.zone_id, zones.nombre, z.target_month, z.anomaly_mm, z.spi, z.cell_count
FROM z LEFT JOIN zones ON zones.id = z.zone_id
"""

ANOMALY_COLORS_SQL = f"""
WITH a AS ({FORECAST_ANOMALY_SQL}),
f AS (SELECT issued_at, cell_id, anomaly_mm, {sq.fin('anomaly_mm')} AS x FROM a),
m AS (SELECT issued_at, CASE WHEN max(abs(x)) = 0 THEN 1.0 ELSE max(abs(x)) END AS mag FROM f GROUP BY issued_at),
c AS (SELECT f.*, least(abs(f.x) / m.mag, 1.0) AS r FROM f JOIN m USING (issued_at))
SELECT issued_at, cell_id, anomaly_mm,
  CASE WHEN x IS NULL OR r IS NULL THEN '#CCCCCC'
    WHEN x < 0 THEN printf('#%02X%02X%02X', 220, CAST(floor(220 * (1 - r)) AS INTEGER), CAST(floor(220 * (1 - r)) AS INTEGER))
    WHEN x > 0 THEN printf('#%02X%02X%02X', CAST(floor(220 * (1 - r)) AS INTEGER), CAST(floor(220 * (1 - r)) AS INTEGER), 220)
    ELSE '#C8C8C8' END AS color
FROM c
"""


def forecast_verification(fc: DataFrame, obs: DataFrame, var: str = "SPI", scale: int = 3) -> DataFrame:
    """Per cell and horizon: forecasts paired with the index later observed for their target month.

    Forecast keys are merged first; the observed side is the cell series of
    the same index (CHIRPS, SAT_RAW where the cell has it). Returns n, bias
    (mean of forecast minus observed), MAE and RMSE over pairs with both
    values finite.
    """
    f = merge_forecast_keys(fc, var, scale).select(
        "cell_id", "horizon", target_month("issued_at", "horizon").alias("month"), F.col("value").alias("forecast")
    ).where(F.col("forecast").isNotNull())
    o = index_series(obs, var=var, scale=scale).select(
        "cell_id", F.trunc("date", "month").alias("month"), F.col("value").alias("observed")
    )
    err = f.join(o, ["cell_id", "month"]).select("cell_id", "horizon", (F.col("forecast") - F.col("observed")).alias("e"))
    return err.groupBy("cell_id", "horizon").agg(
        F.count("*").alias("n"), F.avg("e").alias("bias"), F.avg(F.abs("e")).alias("mae"),
        F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"),
    )


def forecast_skill(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Bias, MAE and RMSE of SPI-3 forecasts against the SPI-3 observed for their target months, per cell and horizon."""
    fc, obs = read_tables(spark, lake_dir, "forecasts", "observations")
    return forecast_verification(fc, obs)


def _forecast_skill_sql() -> str:
    return f"""
WITH f AS (SELECT cell_id, horizon, {_TARGET.format(h='horizon')} AS month, value AS forecast FROM {_MERGED}
           WHERE value IS NOT NULL),
o AS (SELECT cell_id, CAST(date_trunc('month', date) AS DATE) AS month, value AS observed FROM ({CELL_SERIES_SQL})),
e AS (SELECT f.cell_id, f.horizon, f.forecast - o.observed AS e FROM f JOIN o USING (cell_id, month))
SELECT cell_id, horizon, count(*) AS n, avg(e) AS bias, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM e GROUP BY cell_id, horizon
"""


FORECAST_SKILL_SQL = _forecast_skill_sql()
