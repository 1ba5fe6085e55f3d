"""Gridded history: cell series, maps, zone maps and zone series of drought indices and variables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dryspell.functions.classes import (
    MISSING_COLOR,
    SPI_SCALE,
    drought_category,
    drought_color,
    index_severity,
    variable_class,
    variable_color,
    variable_label,
)
from dryspell.functions.colors import precip_ramp_color, ramp_color
from dryspell.functions.names import INDEX_VARS, is_daily, is_monthly, normalize_freq, normalize_var, var_is
from dryspell.functions.sources import default_source_col
from dryspell.functions.values import finite
from dryspell.operators.asof import month_sequence, used_month_dates
from dryspell.operators.select import preferred_source_stats, select_series
from dryspell.operators.sizing import broadcast_if_small, partitions_for
from dryspell.operators.zonal import cell_weights, zonal_mean
from dryspell.plans import sqltext as sq
from dryspell.sources.storage import reliable_checkpoint
from dryspell.sources.tables import read_table, read_tables

MAP_START, MAP_END = "2015-01-01", "2025-12-01"


def _classed(df: DataFrame, value: str = "value", color: bool = True) -> DataFrame:
    df = df.withColumn("severity", SPI_SCALE.severity(value))
    df = df.withColumn("category", drought_category("severity"))
    if color:
        df = df.withColumn("color", drought_color("severity"))
    return df


# ---------------------------------------------------------------- cell series


def index_series(obs: DataFrame, product="CHIRPS", var="SPI", scale=3, freq="M", source="SAT_RAW") -> DataFrame:
    """One value per cell and date: the largest finite value, from ``source`` where the cell has it.

    Rows are first reduced per (cell, date) with map-side partial aggregation,
    keeping the best value of the preferred source and of all sources apart,
    so the per-cell source check runs over at most two values per date.
    """
    rows = select_series(obs, product, var, scale, freq).where(F.col("cell_id").isNotNull())
    is_src = F.coalesce(F.col("source") == F.lit(source), F.lit(False))
    v = finite("value")
    per_date = rows.groupBy("cell_id", F.to_date("date").alias("date")).agg(
        F.max(F.when(is_src, v)).alias("v_src"),
        F.max(v).alias("v_all"),
        F.max(is_src).alias("src_here"),
    )
    has_src = F.max("src_here").over(Window.partitionBy("cell_id"))
    out = (
        per_date.withColumn("value", F.when(has_src, F.col("v_src")).otherwise(F.col("v_all")))
        .where(F.col("value").isNotNull())
        .select("cell_id", "date", "value")
    )
    return _classed(out).select("cell_id", "date", "value", "category", "color", "severity")


def cell_series(spark: SparkSession, lake_dir: str) -> DataFrame:
    """SPI-3 series of every CHIRPS cell with drought classes."""
    return index_series(read_table(spark, lake_dir, "observations"))


# ---------------------------------------------------------------- grid maps


def index_map(obs: DataFrame, start=MAP_START, end=MAP_END, product="CHIRPS", var="SPI", scale=3, freq="M",
              source="SAT_RAW") -> DataFrame:
    """Monthly maps with nearest-date fallback: per target and cell, mean, record count and class.

    One scan feeds one (date, cell) aggregate that carries the source
    preference; date availability and the maps both read that aggregate.
    """
    rows = select_series(obs, product, var, scale, freq).select(
        "cell_id", F.to_date("date").alias("date"), "lat", "lon", "source", finite("value").alias("v"),
    )
    # Read three times below (dates, maps); checkpointed once so the scan runs once.
    stats = reliable_checkpoint(preferred_source_stats(rows, source))
    targets = used_month_dates(stats.select("date", (F.col("finite") > 0).alias("has_finite")), start, end)
    per_cell = stats.where(F.col("cell_id").isNotNull())
    # ``targets`` has one row per requested month, a bound fixed by the parameters.
    out = per_cell.join(F.broadcast(targets), per_cell["date"] == targets["used_date"]).select(
        "target_date", "cell_id", "lat", "lon", "used_date", "fallback_used", "value",
        F.col("records").alias("records_in_cell"),
    )
    return _classed(out).select(
        "target_date", "cell_id", "lat", "lon", "used_date", "fallback_used", "value", "records_in_cell",
        "category", "color", "severity",
    )


def grid_map(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Monthly SPI-3 maps of all CHIRPS cells, 2015-2025, with nearest-date fallback."""
    return index_map(read_table(spark, lake_dir, "observations"))


# ---------------------------------------------------------------- zones


def _zone_stats(obs, weights, product, var, scale, freq, source, restrict_to_weighted):
    """Per (date, cell) statistics of the selected rows after the source preference (one scan).

    Cells without a weight also decide which source is used, and go afterwards.
    """
    rows = select_series(obs, product, var, scale, freq)
    rows = rows.select("cell_id", F.to_date("date").alias("date"), "source", finite("value").alias("v"))
    stats = preferred_source_stats(rows, source, extra_min=())
    if restrict_to_weighted:
        stats = stats.join(broadcast_if_small(weights.select("cell_id").distinct()), "cell_id", "left_semi")
    return stats


def _cell_date_means(stats: DataFrame) -> DataFrame:
    return stats.where(F.col("cell_id").isNotNull() & (F.col("finite") > 0)).select("cell_id", "date", "value")


def zonal_index_series(obs, cells, zone_weights, zones, product="CHIRPS", var="SPI", scale=3, freq="M",
                       source="SAT_RAW") -> DataFrame:
    """Per zone and date: area-weighted mean of the cells' mean finite values, with classes."""
    weights = cell_weights(cells, zone_weights, product)
    stats = _zone_stats(obs, weights, product, var, scale, freq, source, restrict_to_weighted=False)
    z = zonal_mean(_cell_date_means(stats), weights, by="date")
    names = broadcast_if_small(zones.select(F.col("id").alias("zone_id"), "nombre"))
    out = z.join(names, "zone_id", "left")
    return _classed(out).select(
        F.col("zone_id").cast("int"), "nombre", "date", "value", "cell_count", "category", "color", "severity"
    )


def zone_series(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How dry was each basin, month by month: area-weighted SPI-3 per zone and month."""
    return zonal_index_series(*read_tables(spark, lake_dir, "observations", "cells", "zone_weights", "zones"))


def zonal_index_map(obs, cells, zone_weights, zones, start=MAP_START, end=MAP_END, product="CHIRPS", var="SPI",
                    scale=3, freq="M", source="SAT_RAW") -> DataFrame:
    """Per monthly target and every zone: area-weighted mean on the used date; grey when missing."""
    weights = cell_weights(cells, zone_weights, product)
    # Read for the dates and for the means; checkpointed once so the scan runs once.
    stats = reliable_checkpoint(_zone_stats(obs, weights, product, var, scale, freq, source, restrict_to_weighted=True))
    targets = used_month_dates(stats.select("date", (F.col("finite") > 0).alias("has_finite")), start, end)
    means = _cell_date_means(stats)
    on_target = means.join(F.broadcast(targets), means["date"] == targets["used_date"]).select(
        "target_date", "cell_id", "value"
    )
    z = zonal_mean(on_target, weights, by="target_date")
    all_zones = broadcast_if_small(
        zones.select(F.col("id").alias("zone_id"), "nombre", "zone_type").withColumn(
            "target_date", F.explode(month_sequence(start, end))
        )
    )
    out = (
        all_zones.join(F.broadcast(targets.select("target_date", "used_date")), "target_date", "left")
        .join(z, ["zone_id", "target_date"], "left")
        .withColumn("cell_count", F.coalesce("cell_count", F.lit(0)).cast("bigint"))
    )
    out = _classed(out)
    out = out.withColumn("color", F.coalesce("color", F.lit(MISSING_COLOR)))
    return out.select(
        "target_date", F.col("zone_id").cast("int"), "nombre", "zone_type", "used_date", "value", "cell_count",
        "category", "color", "severity",
    )


def zone_map(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Monthly SPI-3 zone maps 2015-2025, every zone listed, grey where no cell has data."""
    return zonal_index_map(*read_tables(spark, lake_dir, "observations", "cells", "zone_weights", "zones"))


def zonal_class_shares(obs, cells, zone_weights, product="CHIRPS", var="SPI", scale=3, freq="M",
                       source="SAT_RAW") -> DataFrame:
    """Per zone, date and drought class: covered area and its share of the zone's area with data."""
    weights = cell_weights(cells, zone_weights, product)
    stats = _zone_stats(obs, weights, product, var, scale, freq, source, restrict_to_weighted=False)
    means = _cell_date_means(stats).withColumn("severity", SPI_SCALE.severity("value"))
    joined = means.join(broadcast_if_small(weights), "cell_id")
    per_class = joined.groupBy("zone_id", "date", "severity").agg(F.sum("area_m2").alias("area_m2"))
    total = F.sum("area_m2").over(Window.partitionBy("zone_id", "date"))
    return per_class.withColumn("share", F.try_divide(F.col("area_m2"), total)).select(
        F.col("zone_id").cast("int"), "date", "severity", "area_m2", "share"
    )


def zone_severity_area_share(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Share of each zone's covered area in each SPI-3 drought class, per month."""
    return zonal_class_shares(*read_tables(spark, lake_dir, "observations", "cells", "zone_weights"))


# ---------------------------------------------------------------- classification


def classify_indices(obs: DataFrame) -> DataFrame:
    """Every index row with its drought class; PDSI and EDDI use their own scales."""
    v = normalize_var("var")
    rows = obs.where(F.upper(F.trim("var")).isin(*INDEX_VARS)).select(
        "date", "cell_id", v.alias("var"), "scale", "source", finite("value").alias("value")
    )
    rows = rows.withColumn("severity", index_severity("value", var="var"))
    return rows.select(
        "date", "cell_id", "var", "scale", "source", "value",
        drought_category("severity").alias("category"), drought_color("severity").alias("color"), "severity",
    )


def classify_index(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Drought category, colour and severity of every index observation."""
    return classify_indices(read_table(spark, lake_dir, "observations"))


def classify_variables(obs: DataFrame, names=("tmean", "tmin", "tmax", "pet")) -> DataFrame:
    """Every temperature / evapotranspiration row with its palette class, label and colour."""
    v = F.lower(F.trim("var"))
    rows = obs.where(v.isin(*names)).select(
        "date", "cell_id", v.alias("var"), "source", finite("value").alias("value")
    )
    rows = rows.withColumn("class", variable_class("value", "var"))
    return rows.select(
        "date", "cell_id", "var", "source", "value", "class",
        variable_label("class").alias("label"), variable_color("class").alias("color"),
    )


def classify_variable(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Six-colour palette classes of every tmean, tmin, tmax and pet observation."""
    return classify_variables(read_table(spark, lake_dir, "observations"))


def map_cell_values(obs: DataFrame, var: str) -> DataFrame:
    """Monthly maps of a variable, one per (ds, source, date): each cell's mean finite value and the map's min and max.

    Rows are partitioned by map once, so the per-cell mean and the map's
    extremes share that one exchange (a map holds one product's grid).
    """
    rows = obs.where(var_is("var", var) & is_monthly("freq") & F.col("cell_id").isNotNull())
    rows = rows.select("ds", "source", "date", "cell_id", finite("value").alias("v")).repartition("ds", "source", "date")
    cellv = rows.groupBy("ds", "source", "date", "cell_id").agg(F.avg("v").alias("value"))
    m = Window.partitionBy("ds", "source", "date")
    return cellv.withColumn("lo", F.min("value").over(m)).withColumn("hi", F.max("value").over(m))


def ramp_maps(obs: DataFrame, var="tmean") -> DataFrame:
    """Monthly maps of a variable coloured by a min-max scaled five-stop ramp."""
    cellv = map_cell_values(obs, var)
    return cellv.select("ds", "source", "date", "cell_id", "value", ramp_color("value", "lo", "hi").alias("color"))


def color_ramp(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Monthly mean-temperature maps coloured by the five-stop ramp."""
    return ramp_maps(read_table(spark, lake_dir, "observations"))


# ---------------------------------------------------------------- statistics and roll-ups


def series_stats(obs: DataFrame) -> DataFrame:
    """Per (cell, var, scale, source, freq): mean, min, max, population std and counts over finite values."""
    v = finite("value")
    return (
        obs.where(F.col("cell_id").isNotNull())
        .withColumn("var", normalize_var("var"))
        .groupBy("cell_id", "var", "scale", "source", "freq")
        .agg(
            F.avg(v).alias("mean"),
            F.min(v).alias("min"),
            F.max(v).alias("max"),
            F.stddev_pop(v).alias("std"),
            F.count(v).alias("valid"),
            F.count_if(v.isNull()).alias("missing"),
            F.count("*").alias("total"),
        )
    )


def value_stats(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Summary statistics of every cell's series per variable, scale, source and frequency."""
    return series_stats(read_table(spark, lake_dir, "observations"))


def monthly_means(obs: DataFrame) -> DataFrame:
    """Daily rows rolled up to calendar months as means (rainfall too), labelled by the month's first day."""
    v = finite("value")
    return (
        obs.where(is_daily("freq") & F.col("cell_id").isNotNull())
        .groupBy(
            "cell_id", "ds", normalize_var("var").alias("var"), "source",
            F.trunc(F.to_date("date"), "month").alias("month"),
        )
        .agg(F.avg(v).alias("value"), F.count(v).alias("n"))
        .where(F.col("n") > 0)
    )


def monthly_mean(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Daily observations of every cell rolled up to monthly means."""
    return monthly_means(read_table(spark, lake_dir, "observations"))


def week_end(c) -> F.Column:
    """The Sunday that ends a date's week (the date itself on a Sunday)."""
    return F.next_day(F.date_sub(c, 1), "Sun")


def bin_end(day, freq: str) -> F.Column:
    """Label of a day's bin: the day (D), its week's Sunday (W) or its month's last day (M)."""
    f = freq.upper()
    if f == "D":
        return day
    if f == "W":
        return week_end(day)
    if f == "M":
        return F.last_day(day)
    raise ValueError(f"unknown frequency {freq}")


def _bin_spine(first, last, freq: str) -> F.Column:
    f = freq.upper()
    if f == "M":
        starts = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))
        return F.transform(starts, lambda d: F.last_day(d))
    step = F.expr("INTERVAL 7 DAYS") if f == "W" else F.expr("INTERVAL 1 DAY")
    return F.sequence(first, last, step)


def resample(daily: DataFrame, freq: str, by="cell_id", day: str = "day", value: str = "v",
             label: str = "bin_end") -> DataFrame:
    """Daily values resampled to D, W (weeks end on Sunday) or M (labelled by the month's last day) bins.

    Every bin from a series' first to its last value is emitted: n, mean,
    sum (0 when empty), min, max (NULL when empty). The spine is generated per
    series from its first and last bin (bounded by the calendar) and left
    joined to the bin aggregates.
    """
    by = [by] if isinstance(by, str) else list(by)
    rows = daily.where(F.col(value).isNotNull()).withColumn(label, bin_end(F.col(day), freq))
    bins = rows.groupBy(*by, label).agg(
        F.count(value).alias("n"), F.avg(value).alias("mean"), F.sum(value).alias("sum"),
        F.min(value).alias("min"), F.max(value).alias("max"),
    )
    spine = bins.groupBy(*by).agg(F.min(label).alias("_a"), F.max(label).alias("_b")).select(
        *by, F.explode(_bin_spine(F.col("_a"), F.col("_b"), freq)).alias(label)
    )
    return spine.join(bins, [*by, label], "left").select(
        *by, label, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean",
        F.coalesce("sum", F.lit(0.0)).alias("sum"), "min", "max",
    )


def daily_precip(obs: DataFrame, product="CHIRPS", source="SAT_RAW") -> DataFrame:
    """Per cell and day: the largest finite daily precipitation value (days without one are absent)."""
    return (
        select_series(obs, product, "precip", None, "D", source)
        .where(F.col("cell_id").isNotNull())
        .groupBy("cell_id", F.to_date("date").alias("day"))
        .agg(F.max(finite("value")).alias("v"))
        .where(F.col("v").isNotNull())
    )


def weekly_resample(obs: DataFrame, product="CHIRPS", source="SAT_RAW") -> DataFrame:
    """Daily precipitation of every cell resampled to Sunday-ending weeks; empty weeks are emitted."""
    return resample(daily_precip(obs, product, source), "W", label="week_end")


def monthly_precip_totals(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Monthly rainfall totals of every CHIRPS cell from its daily record, labelled by month end, empty months included."""
    return resample(daily_precip(read_table(spark, lake_dir, "observations")), "M", label="month_end")


def resample_series(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Weekly mean, sum, min and max of every CHIRPS cell's daily precipitation."""
    return weekly_resample(read_table(spark, lake_dir, "observations")).select(
        "cell_id", "week_end", "n", "mean", "sum", "min", "max"
    )


# ---------------------------------------------------------------- legends

LEGEND_POSITIONS = (0.0, 0.25, 0.5, 0.75, 1.0)


def map_legends(obs: DataFrame, var="precip", qs=LEGEND_POSITIONS) -> DataFrame:
    """Per monthly map (ds, source, date): the values at sorted positions floor((n - 1) * q).

    A map holds one product's cells on one date, so ranking within a map
    partition stays bounded by the grid size.
    """
    rows = obs.where(var_is("var", var) & is_monthly("freq")).select(
        "ds", "source", "date", finite("value").alias("value")
    ).where(F.col("value").isNotNull())
    m = Window.partitionBy("ds", "source", "date")
    ranked = rows.withColumn("_pos", F.row_number().over(m.orderBy("value")) - 1).withColumn("_n", F.count("*").over(m))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    hits = F.filter(qarr, lambda q: F.floor((F.col("_n") - 1) * q) == F.col("_pos"))
    return ranked.where(F.size(hits) > 0).select("ds", "source", "date", F.explode(hits).alias("q"), "value")


def map_legend(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Legend values of every monthly rainfall map at the 0, 25, 50, 75 and 100 percent positions."""
    return map_legends(read_table(spark, lake_dir, "observations"))


# ---------------------------------------------------------------- reference SQL (DuckDB), compared in the tests

_SEL = sq.spi3_rows()

CELL_SERIES_SQL = f"""
WITH sel AS (SELECT * FROM {_SEL} WHERE cell_id IS NOT NULL),
has AS (SELECT cell_id, bool_or(source = 'SAT_RAW') AS has_raw FROM sel GROUP BY cell_id),
vals AS (
  SELECT s.cell_id, s.d AS date, max(s.v) AS value FROM sel s JOIN has h USING (cell_id)
  WHERE (s.source = 'SAT_RAW' OR NOT h.has_raw) AND s.v IS NOT NULL GROUP BY s.cell_id, s.d)
SELECT cell_id, date, value, {sq.category(sq.spi_sev('value'))} AS category,
       {sq.color(sq.spi_sev('value'))} AS color, {sq.spi_sev('value')} AS severity
FROM vals
"""

GRID_MAP_SQL = f"""
WITH sel AS (SELECT * FROM {sq.prefer_raw(_SEL)}),
anyd AS (SELECT DISTINCT d FROM sel),
find AS (SELECT DISTINCT d FROM sel WHERE v IS NOT NULL),
res AS (SELECT target_date, {sq.used_date('target_date', 'anyd', 'find')} AS used_date
        FROM {sq.month_targets('2015-01-01', '2026-01-01')}),
per AS (SELECT d, cell_id, count(*) AS records_in_cell, avg(v) AS value, min(lat) AS lat, min(lon) AS lon
        FROM sel WHERE cell_id IS NOT NULL GROUP BY d, cell_id)
SELECT r.target_date, p.cell_id, p.lat, p.lon, r.used_date, r.used_date <> r.target_date AS fallback_used,
       p.value, p.records_in_cell, {sq.category(sq.spi_sev('p.value'))} AS category,
       {sq.color(sq.spi_sev('p.value'))} AS color, {sq.spi_sev('p.value')} AS severity
FROM res r JOIN per p ON p.d = r.used_date
"""

ZONE_SERIES_SQL = f"""
WITH w AS {sq.CHIRPS_WEIGHTS},
sel AS (SELECT * FROM {sq.prefer_raw(_SEL)}),
cm AS (SELECT cell_id, d, avg(v) AS value FROM sel WHERE cell_id IS NOT NULL AND v IS NOT NULL GROUP BY cell_id, d),
z AS (SELECT w.zone_id, cm.d AS date, sum(cm.value * w.area) / sum(w.area) AS value, count(*) AS cell_count
      FROM cm JOIN w USING (cell_id) GROUP BY w.zone_id, cm.d)
SELECT z.zone_id, zones.nombre, z.date, z.value, z.cell_count, {sq.category(sq.spi_sev('z.value'))} AS category,
       {sq.color(sq.spi_sev('z.value'))} AS color, {sq.spi_sev('z.value')} AS severity
FROM z LEFT JOIN zones ON zones.id = z.zone_id
"""

ZONE_MAP_SQL = f"""
WITH w AS {sq.CHIRPS_WEIGHTS},
sel AS (SELECT * FROM {sq.prefer_raw(sq.spi3_rows())} WHERE cell_id IN (SELECT cell_id FROM w)),
anyd AS (SELECT DISTINCT d FROM sel),
find AS (SELECT DISTINCT d FROM sel WHERE v IS NOT NULL),
res AS (SELECT target_date, {sq.used_date('target_date', 'anyd', 'find')} AS used_date
        FROM {sq.month_targets('2015-01-01', '2026-01-01')}),
cm AS (SELECT cell_id, d, avg(v) AS value FROM sel WHERE v IS NOT NULL GROUP BY cell_id, d),
z AS (SELECT r.target_date, w.zone_id, sum(cm.value * w.area) / sum(w.area) AS value, count(*) AS cell_count
      FROM res r JOIN cm ON cm.d = r.used_date JOIN w USING (cell_id) GROUP BY r.target_date, w.zone_id)
SELECT r.target_date, zones.id AS zone_id, zones.nombre, zones.zone_type, r.used_date, z.value,
       coalesce(z.cell_count, 0) AS cell_count, {sq.category(sq.spi_sev('z.value'))} AS category,
       coalesce({sq.color(sq.spi_sev('z.value'))}, '#CCCCCC') AS color, {sq.spi_sev('z.value')} AS severity
FROM res r CROSS JOIN zones LEFT JOIN z ON z.target_date = r.target_date AND z.zone_id = zones.id
"""

ZONE_SEVERITY_AREA_SHARE_SQL = f"""
WITH w AS {sq.CHIRPS_WEIGHTS},
sel AS (SELECT * FROM {sq.prefer_raw(_SEL)}),
cm AS (SELECT cell_id, d, avg(v) AS value FROM sel WHERE cell_id IS NOT NULL AND v IS NOT NULL GROUP BY cell_id, d),
j AS (SELECT w.zone_id, cm.d AS date, {sq.spi_sev('cm.value')} AS severity, w.area FROM cm JOIN w USING (cell_id))
SELECT zone_id, date, severity, sum(area) AS area_m2,
       sum(area) / sum(sum(area)) OVER (PARTITION BY zone_id, date) AS share
FROM j GROUP BY zone_id, date, severity
"""

CLASSIFY_INDEX_SQL = f"""
WITH r AS (SELECT date, cell_id, upper(trim(var)) AS var, scale, source, {sq.fin('value')} AS value
           FROM observations WHERE upper(trim(var)) IN ('SPI', 'SPEI', 'RAI', 'EDDI', 'PDSI')),
s AS (SELECT *, CASE var WHEN 'PDSI' THEN {sq.pdsi_sev('value')} WHEN 'EDDI' THEN {sq.eddi_sev('value')}
                ELSE {sq.spi_sev('value')} END AS severity FROM r)
SELECT date, cell_id, var, scale, source, value, {sq.category('severity')} AS category,
       {sq.color('severity')} AS color, severity FROM s
"""

CLASSIFY_VARIABLE_SQL = f"""
WITH r AS (SELECT date, cell_id, lower(trim(var)) AS var, source, {sq.fin('value')} AS value FROM observations
           WHERE lower(trim(var)) IN ('tmean', 'tmin', 'tmax', 'pet')),
e AS (SELECT *, CASE var WHEN 'tmean' THEN [10, 11.5, 13, 14.5, 16] WHEN 'tmin' THEN [2, 4, 6.5, 9, 11]
                WHEN 'tmax' THEN [16.5, 18.5, 20.5, 22.5, 24] ELSE [3, 6, 9, 12, 15] END AS edges FROM r),
c AS (SELECT *, CASE WHEN value IS NULL THEN NULL ELSE
        len(list_filter(edges, lambda x: x <= value)) END AS klass FROM e)
SELECT date, cell_id, var, source, value, CAST(klass AS INTEGER) AS class,
  CASE klass WHEN 0 THEN 'Muy baja' WHEN 1 THEN 'Baja' WHEN 2 THEN 'Media-baja' WHEN 3 THEN 'Media-alta'
    WHEN 4 THEN 'Alta' WHEN 5 THEN 'Muy alta' END AS label,
  CASE klass WHEN 0 THEN '#084081' WHEN 1 THEN '#2171B5' WHEN 2 THEN '#6BAED6' WHEN 3 THEN '#FEE090'
    WHEN 4 THEN '#FC8D59' WHEN 5 THEN '#D7191C' END AS color
FROM c
"""

VALUE_STATS_SQL = f"""
WITH r AS (SELECT cell_id, {sq.NORM_VAR} AS var, scale, source, freq, {sq.fin('value')} AS v
           FROM observations WHERE cell_id IS NOT NULL)
SELECT cell_id, var, scale, source, freq, avg(v) AS mean, min(v) AS min, max(v) AS max, stddev_pop(v) AS std,
       count(v) AS valid, count(*) - count(v) AS missing, count(*) AS total
FROM r GROUP BY cell_id, var, scale, source, freq
"""

MONTHLY_MEAN_SQL = f"""
WITH r AS (SELECT cell_id, ds, {sq.NORM_VAR} AS var, source, {sq.month_of('date')} AS month, {sq.fin('value')} AS v
           FROM observations WHERE upper(trim(freq)) = 'D' AND cell_id IS NOT NULL)
SELECT cell_id, ds, var, source, month, avg(v) AS value, count(v) AS n
FROM r GROUP BY cell_id, ds, var, source, month HAVING count(v) > 0
"""

RESAMPLE_SERIES_SQL = f"""
WITH r AS (SELECT cell_id, {sq.day('date')} AS day, max({sq.fin('value')}) AS v FROM observations
           WHERE ds = 'CHIRPS' AND source = 'SAT_RAW' AND upper(trim(freq)) = 'D' AND {sq.IS_PRECIP}
             AND cell_id IS NOT NULL GROUP BY cell_id, day),
d AS (SELECT cell_id, day, v, CAST(day + CAST((7 - dayofweek(day)) % 7 AS INTEGER) AS DATE) AS week_end FROM r WHERE v IS NOT NULL),
wk AS (SELECT cell_id, week_end, count(*) AS n, avg(v) AS mean, sum(v) AS sum, min(v) AS min, max(v) AS max
       FROM d GROUP BY cell_id, week_end),
sp AS (SELECT cell_id, CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end
       FROM wk GROUP BY cell_id)
SELECT sp.cell_id, sp.week_end, coalesce(wk.n, 0) AS n, wk.mean, coalesce(wk.sum, 0) AS sum, wk.min, wk.max
FROM sp LEFT JOIN wk USING (cell_id, week_end)
"""

COLOR_RAMP_SQL = f"""
WITH r AS (SELECT ds, source, date, cell_id, avg({sq.fin('value')}) AS value FROM observations
           WHERE lower(trim(var)) = 'tmean' AND {sq.MONTHLY} AND cell_id IS NOT NULL GROUP BY ds, source, date, cell_id),
m AS (SELECT *, min(value) OVER (PARTITION BY ds, source, date) AS lo, max(value) OVER (PARTITION BY ds, source, date) AS hi FROM r),
t AS (SELECT *, greatest(least((value - lo) / (hi - lo), 1.0), 0.0) AS t FROM m WHERE value IS NOT NULL AND hi <> lo),
q AS (SELECT *, CAST(least(floor(t / 0.25), 3) AS INTEGER) AS q FROM t),
f AS (SELECT *, (t - q * 0.25) / 0.25 AS f,
        [30, 37, 6, 250][q + 1] AS r0, [37, 6, 250, 220][q + 1] AS r1,
        [58, 99, 182, 204][q + 1] AS g0, [99, 182, 204, 38][q + 1] AS g1,
        [138, 235, 212, 21][q + 1] AS b0, [235, 212, 21, 38][q + 1] AS b1 FROM q),
c AS (SELECT ds, source, date, cell_id, value,
        '#' || lower(printf('%02x%02x%02x', CAST(floor(r0 + (r1 - r0) * f) AS INTEGER),
          CAST(floor(g0 + (g1 - g0) * f) AS INTEGER), CAST(floor(b0 + (b1 - b0) * f) AS INTEGER))) AS color FROM f)
SELECT m.ds, m.source, m.date, m.cell_id, m.value, coalesce(c.color, '#CCCCCC') AS color
FROM m LEFT JOIN c USING (ds, source, date, cell_id)
"""

MAP_LEGEND_SQL = f"""
WITH r AS (SELECT ds, source, date, {sq.fin('value')} AS value FROM observations
           WHERE {sq.IS_PRECIP} AND {sq.MONTHLY} AND isfinite(CAST(value AS DOUBLE))),
k AS (SELECT *, row_number() OVER (PARTITION BY ds, source, date ORDER BY value) - 1 AS pos,
        count(*) OVER (PARTITION BY ds, source, date) AS n FROM r),
q AS (SELECT unnest([0.0, 0.25, 0.5, 0.75, 1.0]) AS q)
SELECT k.ds, k.source, k.date, q.q, k.value FROM k JOIN q ON floor((k.n - 1) * q.q) = k.pos
"""


def class_legend(maps: DataFrame, by="target_date") -> DataFrame:
    """Categories present in each classed map, driest first, with their cell counts."""
    by = [by] if isinstance(by, str) else list(by)
    return (
        maps.where(F.col("severity").isNotNull())
        .groupBy(*by, "severity")
        .agg(F.count("*").alias("cells"))
        .select(*by, "severity", drought_category("severity").alias("category"),
                drought_color("severity").alias("color"), "cells")
    )


def map_class_legend(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Legend of every monthly SPI-3 grid map: the drought classes present, by severity, with cell counts."""
    return class_legend(grid_map(spark, lake_dir))


def precip_ramp_maps(obs: DataFrame) -> DataFrame:
    """Monthly rainfall maps coloured from red (driest cell) to blue (wettest), per (ds, source, date)."""
    cellv = map_cell_values(obs, "precip")
    return cellv.select("ds", "source", "date", "cell_id", "value",
                        precip_ramp_color("value", "lo", "hi").alias("color"))


def precip_map_colors(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Monthly rainfall maps coloured on the red-to-blue rainfall ramp."""
    return precip_ramp_maps(read_table(spark, lake_dir, "observations"))


MONTHLY_PRECIP_TOTALS_SQL = f"""
WITH r AS (SELECT cell_id, {sq.day('date')} AS day, max({sq.fin('value')}) AS v FROM observations
           WHERE ds = 'CHIRPS' AND source = 'SAT_RAW' AND upper(trim(freq)) = 'D' AND {sq.IS_PRECIP}
             AND cell_id IS NOT NULL GROUP BY cell_id, day),
m AS (SELECT cell_id, last_day(day) AS month_end, count(*) AS n, avg(v) AS mean, sum(v) AS sum, min(v) AS min,
        max(v) AS max FROM r WHERE v IS NOT NULL GROUP BY cell_id, last_day(day)),
sp AS (SELECT cell_id, last_day(CAST(unnest(generate_series(date_trunc('month', min(month_end)),
         date_trunc('month', max(month_end)), INTERVAL 1 MONTH)) AS DATE)) AS month_end FROM m GROUP BY cell_id)
SELECT sp.cell_id, sp.month_end, coalesce(m.n, 0) AS n, m.mean, coalesce(m.sum, 0) AS sum, m.min, m.max
FROM sp LEFT JOIN m USING (cell_id, month_end)
"""

MAP_CLASS_LEGEND_SQL = f"""
WITH g AS ({GRID_MAP_SQL})
SELECT target_date, severity, category, color, count(*) AS cells FROM g WHERE severity IS NOT NULL
GROUP BY target_date, severity, category, color
"""

PRECIP_MAP_COLORS_SQL = f"""
WITH r AS (SELECT ds, source, date, cell_id, avg({sq.fin('value')}) AS value FROM observations
           WHERE {sq.IS_PRECIP} AND {sq.MONTHLY} AND cell_id IS NOT NULL GROUP BY ds, source, date, cell_id),
m AS (SELECT *, min(value) OVER (PARTITION BY ds, source, date) AS lo, max(value) OVER (PARTITION BY ds, source, date) AS hi FROM r),
t AS (SELECT *, greatest(least((value - lo) / (hi - lo), 1.0), 0.0) AS t FROM m WHERE value IS NOT NULL AND hi <> lo)
SELECT m.ds, m.source, m.date, m.cell_id, m.value, coalesce(
  '#' || printf('%02x%02x%02x', CAST(floor(220 + (37 - 220) * t.t) AS INTEGER), CAST(floor(38 + (99 - 38) * t.t) AS INTEGER),
    CAST(floor(38 + (235 - 38) * t.t) AS INTEGER)), '#CCCCCC') AS color
FROM m LEFT JOIN t USING (ds, source, date, cell_id)
"""


# ---------------------------------------------------------------- series of every product and variable


def default_source_series(obs: DataFrame) -> DataFrame:
    """Monthly series of every product, variable, scale and cell from its default source.

    Per (product, variable): rows of the default source, or every source
    when the pair has none. Frequency: indices use M; other variables M if
    they have monthly rows, else their only frequency, else D; a variable
    that only has daily rows is rolled up to monthly means (after taking the
    largest finite value of each day). Per date the largest finite value
    across the kept rows counts. The source and frequency choices are small
    per-pair aggregates joined back. Rows are dealt out by series before they are
    aggregated, so that no task holds all days of a large file.
    """
    rows = obs.where(F.col("cell_id").isNotNull()).select(
        "ds", normalize_var("var").alias("var"), "scale", "cell_id", "date", "source",
        normalize_freq("freq").alias("freq"), finite("value").alias("v"),
    ).withColumn("_default", default_source_col("ds", "var"))
    pairs = rows.groupBy("ds", "var").agg(
        F.max(F.col("source") == F.col("_default")).alias("_has_default"),
        F.collect_set("freq").alias("_freqs"),
    ).select(
        "ds", "var", "_has_default",
        F.when(F.col("var").isin(*INDEX_VARS), F.lit("M"))
        .when(F.array_contains("_freqs", F.lit("M")), F.lit("M"))
        .when(F.size("_freqs") == 1, F.element_at("_freqs", 1))
        .otherwise(F.lit("D")).alias("freq_used"),
    )
    kept = rows.join(broadcast_if_small(pairs), ["ds", "var"]).where(
        (~F.col("_has_default") | (F.col("source") == F.col("_default"))) & (F.col("freq") == F.col("freq_used"))
    ).repartition(partitions_for(obs), "ds", "var", "scale", "cell_id")
    per_day = kept.groupBy("ds", "var", "scale", "cell_id", "freq_used", F.to_date("date").alias("day")).agg(
        F.max("v").alias("v"), F.first("_has_default").alias("_has_default"), F.first("_default").alias("_default")
    )
    monthly = F.col("freq_used") == F.lit("D")
    out = per_day.withColumn("date", F.when(monthly, F.trunc("day", "month")).otherwise(F.col("day"))).groupBy(
        "ds", "var", "scale", "cell_id", "date"
    ).agg(
        F.avg("v").alias("value"), F.first("freq_used").alias("freq_used"),
        F.first(F.when(F.col("_has_default"), F.col("_default")).otherwise(F.lit("*"))).alias("source_used"),
    )
    return out.where(F.col("value").isNotNull()).select(
        "ds", "var", "scale", "cell_id", "date", "value", "source_used", "freq_used"
    )


def variable_series(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Series of every product, variable, scale and cell from the default source; daily-only variables as monthly means."""
    return default_source_series(read_table(spark, lake_dir, "observations"))


VARIABLE_SERIES_SQL = f"""
WITH r AS (SELECT ds, {sq.NORM_VAR} AS var, scale, cell_id, {sq.day('date')} AS day, source,
             CASE WHEN {sq.MONTHLY} THEN 'M' ELSE upper(trim(freq)) END AS freq, {sq.fin('value')} AS v
           FROM observations WHERE cell_id IS NOT NULL),
d AS (SELECT *, CASE
        WHEN var = 'PDSI' AND upper(ds) = 'CHIRPS' THEN 'SAT_LSCDF'
        WHEN var IN ('tmean', 'tmin', 'tmax') AND upper(ds) = 'IMERG' THEN 'SAT_RAW'
        WHEN var IN ('EDDI', 'pet') THEN 'PET_HARGREAVES'
        WHEN upper(ds) = 'IMERG' THEN 'SAT_LSCDF' WHEN upper(ds) = 'CHIRPS' THEN 'SAT_RAW'
        WHEN upper(ds) = 'ERA5_LAND' THEN 'OBS_INTERP' ELSE 'OBS_IDW' END AS dflt FROM r),
p AS (SELECT ds, var, bool_or(source = dflt) AS has_default, list(DISTINCT freq) AS freqs FROM d GROUP BY ds, var),
c AS (SELECT ds, var, has_default, CASE WHEN var IN ('SPI', 'SPEI', 'RAI', 'EDDI', 'PDSI') THEN 'M'
        WHEN list_contains(freqs, 'M') THEN 'M' WHEN len(freqs) = 1 THEN freqs[1] ELSE 'D' END AS freq_used FROM p),
k AS (SELECT d.*, c.has_default, c.freq_used FROM d JOIN c USING (ds, var)
      WHERE (NOT c.has_default OR d.source = d.dflt) AND d.freq = c.freq_used),
pd AS (SELECT ds, var, scale, cell_id, freq_used, day, max(v) AS v, any_value(has_default) AS has_default,
         any_value(dflt) AS dflt FROM k GROUP BY ALL),
m AS (SELECT ds, var, scale, cell_id, CASE WHEN freq_used = 'D' THEN CAST(date_trunc('month', day) AS DATE) ELSE day END AS date,
        avg(v) AS value, any_value(freq_used) AS freq_used,
        any_value(CASE WHEN has_default THEN dflt ELSE '*' END) AS source_used FROM pd GROUP BY ALL)
SELECT ds, var, scale, cell_id, date, value, source_used, freq_used FROM m WHERE value IS NOT NULL
"""


def drought_runs(series: DataFrame, by="zone_id", threshold: float = -1.0) -> DataFrame:
    """Runs of consecutive calendar months with ``value < threshold`` per ``by``: start, end, length, peak, mean.

    Gaps and islands: among the dry months of a series, month number minus
    row number is constant along a run. The window runs per series over
    monthly rows, so its partitions are bounded by the calendar.
    """
    by = [by] if isinstance(by, str) else list(by)
    dry = series.where(F.col("value") < F.lit(threshold)).withColumn(
        "_m", F.year("date") * 12 + F.month("date")
    )
    w = Window.partitionBy(*by).orderBy("_m")
    runs = dry.withColumn("_run", F.col("_m") - F.row_number().over(w))
    return runs.groupBy(*by, "_run").agg(
        F.min("date").alias("start"), F.max("date").alias("end"), F.count("*").alias("months"),
        F.min("value").alias("peak"), F.avg("value").alias("mean"),
    ).drop("_run")


def zone_drought_events(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Basin drought events: runs of consecutive months with area-weighted SPI-3 below -1, per zone."""
    return drought_runs(zone_series(spark, lake_dir).select("zone_id", "date", "value"))


ZONE_DROUGHT_EVENTS_SQL = f"""
WITH z AS ({ZONE_SERIES_SQL}),
d AS (SELECT zone_id, date, value, year(date) * 12 + month(date) AS m FROM z WHERE value < -1),
r AS (SELECT *, m - row_number() OVER (PARTITION BY zone_id ORDER BY m) AS run FROM d)
SELECT zone_id, min(date) AS start, max(date) AS "end", count(*) AS months, min(value) AS peak, avg(value) AS mean
FROM r GROUP BY zone_id, run
"""


def cell_drought_events(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Drought events of every grid cell: runs of consecutive months with SPI-3 below -1 (start, end, length, peak)."""
    return drought_runs(cell_series(spark, lake_dir).select("cell_id", "date", "value"), by="cell_id")


CELL_DROUGHT_EVENTS_SQL = f"""
WITH c AS ({CELL_SERIES_SQL}),
d AS (SELECT cell_id, date, value, year(date) * 12 + month(date) AS m FROM c WHERE value < -1),
r AS (SELECT *, m - row_number() OVER (PARTITION BY cell_id ORDER BY m) AS run FROM d)
SELECT cell_id, min(date) AS start, max(date) AS "end", count(*) AS months, min(value) AS peak, avg(value) AS mean
FROM r GROUP BY cell_id, run
"""
