"""Table upkeep: ingest gates, monthly upserts, tiered updates, compaction and current-state reads.

Writes never overwrite an input. Every run writes a new version directory
(``vNNNNNN``) and readers take the newest version that finished. The large
base tier is rewritten only by compaction; monthly deliveries go to the small
updates tier, which wins over the base on read.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dryspell.functions.grid import cell_id_of, lat_of_id, lon_of_id
from dryspell.functions.names import INDEX_VARS, PRECIP_ALIASES, normalize_freq
from dryspell.functions.values import finite, finite_rank
from dryspell.operators.keys import latest_per_key, null_safe_join
from dryspell.operators.sizing import broadcast_if_small, partitions_for
from dryspell.plans import sqltext as sq
from dryspell.plans.forecast import merge_forecast_keys
from dryspell.plans.stations import STATION_COLUMNS, dedup_station_rows, normalize_station_rows
from dryspell.sources.contracts import (
    FORECAST_COLUMNS,
    OBSERVATION_COLUMNS,
    OBSERVATION_KEY,
    STATION_INDEX_COLUMNS,
    check_contract,
    conform,
)
from dryspell.sources.storage import job_dir, latest_version, next_version_path
from dryspell.sources.tables import read_table

log = logging.getLogger("dryspell")

OBS_COLUMNS = [c for c, _ in OBSERVATION_COLUMNS]


def write_dataset(df: DataFrame, path: str, partition_by=None, mode: str = "errorifexists") -> str:
    """Write zstd-compressed Parquet (an empty DataFrame writes an empty table with its schema)."""
    w = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


# ---------------------------------------------------------------- ingest


def clean_observations(raw: DataFrame) -> DataFrame:
    """Observations in canonical form: names, frequencies, dates, ids and missing values normalised.

    Checks the 16-column contract first (a missing column fails before any
    write; extra columns are reported and dropped).
    """
    check_contract(raw, OBSERVATION_COLUMNS, "observations")
    df = conform(raw, OBSERVATION_COLUMNS)
    t = F.trim("var")
    var = (
        F.when(F.upper(t).isin(*INDEX_VARS), F.upper(t))
        .when(F.lower(t).isin(*PRECIP_ALIASES), F.lit("precip"))
        .otherwise(F.lower(t))
    )
    freq = normalize_freq("freq")
    day = F.to_date("date")
    date = F.when(freq == "M", F.trunc(day, "month")).otherwise(day)
    cell = F.coalesce(F.col("cell_id"), cell_id_of("lon", "lat"))
    return df.select(
        F.upper("ds").alias("ds"), freq.alias("freq"), date.alias("date"), cell.alias("cell_id"),
        F.coalesce(F.col("lon"), lon_of_id("cell_id")).alias("lon"),
        F.coalesce(F.col("lat"), lat_of_id("cell_id")).alias("lat"),
        "elevation", "kind", var.alias("var"), "source", "scale", finite("value").alias("value"),
        "conf_interp", "conf_flag", "n_used", "neff",
    )


CLEAN_OBSERVATION_SCHEMA = (
    "ds string, freq string, date date, cell_id string, lon double, lat double, elevation double, kind string, "
    "var string, source string, scale int, value double, conf_interp double, conf_flag int, n_used int, neff double"
)


def write_clean_observations(clean: DataFrame, path: str) -> str:
    """Write the clean table partitioned by product and variable, sorted by cell and date inside.

    Later queries then prune whole directories on ``ds`` and ``var`` and
    row groups on ``cell_id`` and ``date``. Ranges of cells and dates share out
    the rows, so a product's longest series is written by many tasks.
    """
    order = ["ds", "var", "cell_id", "date"]
    ordered = clean.repartitionByRange(partitions_for(clean), *order).sortWithinPartitions(*order)
    return write_dataset(ordered, path, partition_by=["ds", "var"])


def read_clean_observations(spark: SparkSession, path: str) -> DataFrame:
    """The clean table in contract column order (partition columns typed by the contract)."""
    cols = [c.split()[0] for c in CLEAN_OBSERVATION_SCHEMA.split(", ")]
    return spark.read.schema(CLEAN_OBSERVATION_SCHEMA).parquet(path).select(*cols)


def ingest_observations(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load raw observations into one clean long table, written as zstd Parquet; returns what was written."""
    out = job_dir(spark, "ingest-observations")
    write_clean_observations(clean_observations(read_table(spark, lake_dir, "observations")), out)
    return read_clean_observations(spark, out)


# Legacy wide export: alias (lower-case) -> variable name.
WIDE_ALIASES = (("prec", "precip"), ("t_mean", "tmean"), ("etp", "pet"), ("wb", "balance"), ("spi", "SPI"))


def wide_to_long(wide: DataFrame) -> DataFrame:
    """Wide export (one column per variable) to long rows, one per cell, month and variable column.

    Columns are resolved case-insensitively by alias; ``unpivot`` keeps the
    whole job in the JVM.
    """
    by_lower = {c.lower(): c for c in wide.columns}
    date_col = next(by_lower[c] for c in ("date", "datetime", "fecha", "ds", "time") if c in by_lower)
    lat = by_lower.get("lat", by_lower.get("latitude"))
    lon = by_lower.get("lon", by_lower.get("longitude"))
    values = [(by_lower[a], name) for a, name in WIDE_ALIASES if a in by_lower]
    base = wide.select(
        F.to_date(date_col).alias("date"),
        F.col(by_lower["cell_id"]).alias("cell_id") if "cell_id" in by_lower else F.lit(None).cast("string").alias("cell_id"),
        F.col(lat).cast("double").alias("lat"), F.col(lon).cast("double").alias("lon"),
        F.col(by_lower["freq"]).alias("freq"),
        *[finite(src).alias(name) for src, name in values],
    )
    long = base.unpivot(["date", "cell_id", "lat", "lon", "freq"], [n for _, n in values], "var", "value")
    f = F.upper(F.trim("freq"))
    return long.select(
        "date", F.coalesce(F.col("cell_id"), cell_id_of("lon", "lat")).alias("cell_id"), "lat", "lon",
        F.when(f.isin("M", "MONTHLY"), F.lit("M")).otherwise(f).alias("freq"),
        "var", F.lit(None).cast("int").alias("scale"), F.col("value").cast("double").alias("value"),
    )


def ingest_wide_observations(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The wide legacy export as long observation rows, written as Parquet."""
    out = job_dir(spark, "ingest-wide")
    write_dataset(wide_to_long(read_table(spark, lake_dir, "obs_wide")), out)
    return spark.read.parquet(out)


def clean_station_indices(raw: DataFrame) -> DataFrame:
    """Station export under English names, one row per natural key (the largest row id)."""
    check_contract(raw, STATION_INDEX_COLUMNS, "station_indices")
    return dedup_station_rows(normalize_station_rows(raw)).select(*STATION_COLUMNS)


def ingest_station_indices(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Station index exports under English names, replays dropped, written as Parquet."""
    out = job_dir(spark, "ingest-stations")
    write_dataset(clean_station_indices(read_table(spark, lake_dir, "station_indices")), out)
    return spark.read.parquet(out)


def clean_forecasts(raw: DataFrame) -> DataFrame:
    """Forecast issues checked and reduced to one row per (issue, cell, var, scale, horizon)."""
    check_contract(raw, FORECAST_COLUMNS, "forecasts")
    m = merge_forecast_keys(raw)
    return m.select("issued_at", "cell_id", "var", "scale", "horizon", "date", "lon", "lat", "value",
                    "q1", "q3", "iqr_min", "iqr_max", "n_rows")


def ingest_forecasts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Forecast issues merged by key and written one directory per issue."""
    out = job_dir(spark, "ingest-forecasts")
    write_dataset(clean_forecasts(read_table(spark, lake_dir, "forecasts")), out, partition_by=["issued_at"])
    return spark.read.parquet(out).select(
        "issued_at", "cell_id", "var", "scale", "horizon", "date", "lon", "lat", "value",
        "q1", "q3", "iqr_min", "iqr_max", "n_rows",
    )


# ---------------------------------------------------------------- upserts


def upsert(base: DataFrame | None, delta: DataFrame, keys=OBSERVATION_KEY, priority: str = "_priority",
           columns=OBS_COLUMNS) -> DataFrame:
    """One row per key (NULL equal to NULL): highest ``priority`` wins, then the largest finite value.

    ``base`` and ``delta`` carry a numeric ``priority`` column (base rows 0,
    delivery rows their delivery number). No base means the delta is the
    snapshot. The reduction is a ``min(struct)`` hash aggregate on the key,
    so repeated keys never meet in one task beyond their own rows.
    """
    rows = delta if base is None else base.unionByName(delta)
    return latest_per_key(rows, list(keys), [-F.col(priority), -finite_rank("value")], list(columns))


# Candidate natural keys, tried in order: observations, station exports, forecasts.
CANDIDATE_KEYS = (
    OBSERVATION_KEY,
    ("codigo", "indice", "escala", "umbral", "fecha_inicial"),
    ("issued_at", "cell_id", "var", "scale", "horizon"),
)


def choose_keys(base: DataFrame, delta: DataFrame, candidates=CANDIDATE_KEYS):
    """The first candidate key whose columns both tables have, or None."""
    have = set(base.columns) & set(delta.columns)
    return next((tuple(k) for k in candidates if set(k) <= have), None)


def upsert_tables(base: DataFrame | None, delta: DataFrame, keys=None) -> DataFrame:
    """Generic upsert of any two tables: one row per key, delta rows winning, then the largest finite ``value``.

    Keys default to :func:`choose_keys`; with no key the delta is appended;
    with no base the delta is the snapshot (still one row per key).
    """
    if base is not None and keys is None:
        keys = choose_keys(base, delta)
        if keys is None:
            return base.unionByName(delta, allowMissingColumns=True)
    if keys is None:
        keys = next((tuple(k) for k in CANDIDATE_KEYS if set(k) <= set(delta.columns)), None)
        if keys is None:
            return delta
    cols = delta.columns if base is None else list(dict.fromkeys(base.columns + delta.columns))
    rows = delta.withColumn("_priority", F.lit(1))
    if base is not None:
        rows = base.withColumn("_priority", F.lit(0)).unionByName(rows, allowMissingColumns=True)
    order = [-F.col("_priority")] + ([-finite_rank("value")] if "value" in cols else [])
    return latest_per_key(rows, list(keys), order, cols)


def _with_priority(df: DataFrame, priority) -> DataFrame:
    return df.withColumn("_priority", priority)


def merge_delta(base: DataFrame, updates: DataFrame, base_unique: bool = False, keys=OBSERVATION_KEY) -> DataFrame:
    """Upsert every delivery into the snapshot, later deliveries winning; base rows rank 0.

    With ``base_unique`` (the base is a previous snapshot, one row per key),
    base rows whose key no delivery touches pass through a size-checked
    broadcast anti-join untouched, and only the touched keys are shuffled
    and reduced: the monthly cost follows the delta, not the base.
    """
    check_contract(updates, OBSERVATION_COLUMNS + (("delivery", "int"),), "obs_updates")
    b = _with_priority(base.select(*OBS_COLUMNS), F.lit(0))
    d = _with_priority(updates.select(*OBS_COLUMNS, "delivery"), F.col("delivery")).drop("delivery")
    if not base_unique:
        return upsert(b, d, keys=keys)
    keys = list(keys)
    touched_keys = broadcast_if_small(updates.select(*keys).distinct())
    untouched = null_safe_join(b, touched_keys, keys, "left_anti").select(*OBS_COLUMNS)
    touched = null_safe_join(b, touched_keys, keys, "left_semi")
    return untouched.unionByName(upsert(touched, d, keys=keys))


def merge_monthly_delta(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Monthly merge into a new snapshot version; reports input, delta and output row counts."""
    base = read_table(spark, lake_dir, "observations")
    updates = read_table(spark, lake_dir, "obs_updates")
    root = job_dir(spark, "snapshots")
    _, path = next_version_path(spark, root)
    write_dataset(merge_delta(base, updates), path)
    out = spark.read.parquet(path)
    log.info("merge: base %d rows, delta %d rows, snapshot %d rows", base.count(), updates.count(), out.count())
    return out


def fold_delivery(tier: DataFrame | None, rows: DataFrame) -> DataFrame:
    """The updates tier after folding in delivery rows.

    The tier keeps each row's ``delivery`` number and the upsert ranks by it,
    so folding is order-independent: a late-arriving older delivery never
    overwrites a newer one, and folding the same delivery twice changes
    nothing.
    """
    d = rows.select(*OBS_COLUMNS, "delivery")
    t = None if tier is None else tier.select(*OBS_COLUMNS, "delivery")
    return upsert(t, d, priority="delivery", columns=OBS_COLUMNS + ["delivery"])


def apply_deliveries(spark: SparkSession, updates: DataFrame, tier_root: str) -> str:
    """Fold every delivery, in delivery order, into the updates tier under ``tier_root``.

    Each delivery's tier is written as the next version directory and read
    back for the next one, which also cuts the lineage. The delivery numbers
    are a short list (one per monthly delivery). Returns the final version's path.
    """
    deliveries = sorted(r[0] for r in updates.select("delivery").distinct().collect())
    current = latest_version(spark, tier_root)
    tier = spark.read.parquet(current[1]) if current else None
    path = current[1] if current else None
    for d in deliveries:
        _, path = next_version_path(spark, tier_root)
        write_dataset(fold_delivery(tier, updates.where(F.col("delivery") == d)), path)
        tier = spark.read.parquet(path)
    return path


def apply_delta_tier(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Tiered update: all deliveries folded into a fresh updates tier; the base is not touched."""
    updates = read_table(spark, lake_dir, "obs_updates")
    check_contract(updates, OBSERVATION_COLUMNS + (("delivery", "int"),), "obs_updates")
    path = apply_deliveries(spark, updates, job_dir(spark, "updates-tier"))
    return spark.read.parquet(path).select(*OBS_COLUMNS)


def current_view(base: DataFrame, tier: DataFrame) -> DataFrame:
    """Base rows whose key has no update, as stored, plus the updates tier (updates win on read).

    The tier is small by design (compaction empties it), so its keys are
    broadcast after a size check and the base is filtered where it is read,
    without a shuffle of the base.
    """
    keys = list(OBSERVATION_KEY)
    tier_keys = broadcast_if_small(tier.select(*keys).distinct())
    kept = null_safe_join(base.select(*OBS_COLUMNS), tier_keys, keys, "left_anti")
    return kept.unionByName(tier.select(*OBS_COLUMNS))


def folded_updates(updates: DataFrame) -> DataFrame:
    """The updates tier in one pass: per key, the highest delivery, then the largest finite value."""
    return fold_delivery(None, updates)


def read_current_observations(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Base and updates read together: corrected values replace old ones without compaction."""
    base = read_table(spark, lake_dir, "observations")
    updates = read_table(spark, lake_dir, "obs_updates")
    return current_view(base, folded_updates(updates)).select(*OBS_COLUMNS)


def compact(base: DataFrame, tier: DataFrame, base_unique: bool = False) -> DataFrame:
    """New base: the updates tier folded into the base (base rows rank 0, duplicates resolved by value).

    With ``base_unique`` (a base written by an earlier compaction), base rows
    whose key the tier does not touch skip the shuffle.
    """
    b = _with_priority(base.select(*OBS_COLUMNS), F.lit(0))
    t = _with_priority(tier.select(*OBS_COLUMNS), F.lit(1))
    if not base_unique:
        return upsert(b, t)
    keys = list(OBSERVATION_KEY)
    touched_keys = broadcast_if_small(tier.select(*keys).distinct())
    untouched = null_safe_join(b, touched_keys, keys, "left_anti").select(*OBS_COLUMNS)
    return untouched.unionByName(upsert(null_safe_join(b, touched_keys, keys, "left_semi"), t))


def write_compacted(spark: SparkSession, merged: DataFrame, base_root: str, tier_root: str) -> tuple[str, str]:
    """Write the new base sorted for range pruning, and an empty updates tier with the same schema."""
    _, base_path = next_version_path(spark, base_root)
    ordered = merged.repartitionByRange("ds", "var", "date", "cell_id").sortWithinPartitions("ds", "var", "date", "cell_id")
    write_dataset(ordered, base_path)
    _, tier_path = next_version_path(spark, tier_root)
    write_dataset(merged.limit(0).withColumn("delivery", F.lit(None).cast("int")), tier_path)
    return base_path, tier_path


def compact_tiers(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compaction: updates folded into a new, sorted base version and an empty updates tier."""
    base = read_table(spark, lake_dir, "observations")
    tier = folded_updates(read_table(spark, lake_dir, "obs_updates"))
    root = job_dir(spark, "tiers")
    base_path, _ = write_compacted(spark, compact(base, tier), root + "/base", root + "/updates")
    return spark.read.parquet(base_path)


# ---------------------------------------------------------------- zone weights


def load_zone_weights(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Idempotent upsert of (zone_id, cell_id_ref) areas, marking each pair added, updated or unchanged.

    A full outer join on the natural key: the incoming area wins, otherwise
    the current one is kept. Loading the same incoming rows again marks
    every pair unchanged.
    """
    cur = current.select("zone_id", "cell_id_ref", F.col("area_m2").alias("_cur"))
    inc = incoming.select("zone_id", "cell_id_ref", F.col("area_m2").alias("_inc"))
    j = cur.join(inc, ["zone_id", "cell_id_ref"], "full")
    action = (
        F.when(F.col("_cur").isNull(), F.lit("added"))
        .when(F.col("_inc").isNotNull() & (F.col("_inc") != F.col("_cur")), F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select(
        F.col("zone_id").cast("int"), F.col("cell_id_ref").cast("bigint"),
        F.coalesce("_inc", "_cur").alias("area_m2"), action.alias("action"),
    )


def write_zone_weights(spark: SparkSession, loaded: DataFrame, root: str) -> str:
    """Write the loaded bridge as the next version and log the added and updated counts."""
    _, path = next_version_path(spark, root)
    write_dataset(loaded, path)
    counts = dict(spark.read.parquet(path).groupBy("action").count().collect())
    log.info("zone weights: %d added, %d updated", counts.get("added", 0), counts.get("updated", 0))
    return path


# ---------------------------------------------------------------- reference SQL (DuckDB), compared in the tests
# Ties between whole rows are free in the merges, so the SQL states what is determined: each key and the value
# that wins it (highest priority, then the largest finite value).

_RANKED = """(SELECT *, row_number() OVER (PARTITION BY date, cell_id, var, source, scale, freq
   ORDER BY priority DESC, CASE WHEN isfinite(CAST(value AS DOUBLE)) THEN CAST(value AS DOUBLE) END DESC NULLS LAST) AS rn
   FROM ({rows}))"""

MERGED_KEY_VALUES_SQL = """
SELECT date, cell_id, var, source, scale, freq, CAST(value AS DOUBLE) AS value FROM """ + _RANKED.format(rows="""
  SELECT date, cell_id, var, source, scale, freq, value, 0 AS priority FROM observations
  UNION ALL SELECT date, cell_id, var, source, scale, freq, value, delivery FROM obs_updates""") + " WHERE rn = 1"

TIER_KEY_VALUES_SQL = """
SELECT date, cell_id, var, source, scale, freq, CAST(value AS DOUBLE) AS value FROM """ + _RANKED.format(rows="""
  SELECT date, cell_id, var, source, scale, freq, value, delivery AS priority FROM obs_updates""") + " WHERE rn = 1"

CURRENT_KEY_VALUES_SQL = TIER_KEY_VALUES_SQL + """
UNION ALL
SELECT o.date, o.cell_id, o.var, o.source, o.scale, o.freq, CAST(o.value AS DOUBLE) FROM observations o
WHERE NOT EXISTS (SELECT 1 FROM obs_updates u WHERE u.date IS NOT DISTINCT FROM o.date
  AND u.cell_id IS NOT DISTINCT FROM o.cell_id AND u.var IS NOT DISTINCT FROM o.var
  AND u.source IS NOT DISTINCT FROM o.source AND u.scale IS NOT DISTINCT FROM o.scale AND u.freq IS NOT DISTINCT FROM o.freq)
"""

INGEST_OBSERVATIONS_SQL = f"""
WITH r AS (SELECT *, CASE WHEN {sq.MONTHLY} THEN 'M' ELSE upper(trim(freq)) END AS f FROM observations)
SELECT upper(ds) AS ds, f AS freq,
  CASE WHEN f = 'M' THEN CAST(date_trunc('month', {sq.day('date')}) AS DATE) ELSE {sq.day('date')} END AS date,
  coalesce(cell_id, CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN printf('%.6f_%.6f', lon, lat) END) AS cell_id,
  coalesce(lon, CASE WHEN len(string_split(cell_id, '_')) = 2 AND TRY_CAST(split_part(cell_id, '_', 2) AS DOUBLE) IS NOT NULL
    THEN TRY_CAST(split_part(cell_id, '_', 1) AS DOUBLE) END) AS lon,
  coalesce(lat, CASE WHEN len(string_split(cell_id, '_')) = 2 AND TRY_CAST(split_part(cell_id, '_', 1) AS DOUBLE) IS NOT NULL
    THEN TRY_CAST(split_part(cell_id, '_', 2) AS DOUBLE) END) AS lat,
  elevation, kind, {sq.NORM_VAR} AS var, source, scale, {sq.fin('value')} AS value, conf_interp, conf_flag, n_used, neff
FROM r
"""

INGEST_WIDE_OBSERVATIONS_SQL = f"""
WITH w AS (SELECT {sq.day('fecha')} AS date, coalesce(cell_id, CASE WHEN longitude IS NOT NULL AND latitude IS NOT NULL
             THEN printf('%.6f_%.6f', longitude, latitude) END) AS cell_id, latitude AS lat, longitude AS lon,
             CASE WHEN upper(trim(freq)) IN ('M', 'MONTHLY') THEN 'M' ELSE upper(trim(freq)) END AS freq,
             {sq.fin('prec')} AS precip, {sq.fin('t_mean')} AS tmean, {sq.fin('etp')} AS pet, {sq.fin('wb')} AS balance,
             {sq.fin('"SPI"')} AS "SPI" FROM obs_wide)
SELECT date, cell_id, lat, lon, freq, var, CAST(NULL AS INTEGER) AS scale, value FROM w
UNPIVOT INCLUDE NULLS (value FOR var IN (precip, tmean, pet, balance, "SPI"))
"""

INGEST_STATION_INDICES_SQL = """
SELECT row_id, station, lat, lon, var, scale, threshold, date, end_date, duration, value FROM (
  SELECT row_no AS row_id, trim(codigo) AS station, latitud AS lat, longitud AS lon, upper(trim(indice)) AS var,
    escala AS scale, CAST(umbral AS DOUBLE) AS threshold, CAST(timezone('UTC', fecha_inicial) AS DATE) AS date,
    CAST(timezone('UTC', fecha_final) AS DATE) AS end_date, duracion AS duration,
    CASE WHEN isfinite(CAST(valor AS DOUBLE)) THEN CAST(valor AS DOUBLE) END AS value,
    row_number() OVER (PARTITION BY trim(codigo), upper(trim(indice)), escala, umbral, CAST(timezone('UTC', fecha_inicial) AS DATE)
                       ORDER BY row_no DESC) AS rn
  FROM station_indices) WHERE rn = 1
"""

INGEST_FORECASTS_SQL = f"""
SELECT issued_at, cell_id, var, scale, horizon, min({sq.day('date')}) AS date, avg(lon) AS lon, avg(lat) AS lat,
  avg({sq.fin('value')}) AS value, avg({sq.fin('q1')}) AS q1, avg({sq.fin('q3')}) AS q3, avg({sq.fin('iqr_min')}) AS iqr_min,
  avg({sq.fin('iqr_max')}) AS iqr_max, count(*) AS n_rows
FROM forecasts GROUP BY issued_at, cell_id, var, scale, horizon
"""
