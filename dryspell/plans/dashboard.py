"""Dashboard reductions over uploaded points: extracts, roll-ups, profiles, samples, clusters, tiles, series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dryspell.functions.grid import tile_bounds, tile_x, tile_y
from dryspell.functions.values import finite
from dryspell.operators.downsample import lttb, minmax_runs
from dryspell.operators.quantiles import exact_median
from dryspell.operators.sample import paginate, sample_exact, sample_quota, strata_count
from dryspell.operators.sample import sample_stratified as stratified_sample
from dryspell.plans import sqltext as sq
from dryspell.sources.tables import read_table

NUMERIC_COLUMNS = ("value", "precip_mm", "temp_c")
PROFILE_COLUMNS = ("latitude", "longitude", "value", "precip_mm", "temp_c")
TEXT_COLUMNS = ("region_id", "station_type")


def _points(spark, lake_dir):
    return read_table(spark, lake_dir, "dashboard_points")


def _long(df: DataFrame, cols) -> DataFrame:
    """One row per input row and numeric column: (column, v) with v finite or NULL."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), finite(c).alias("v")) for c in cols])
    return df.select(F.explode(pairs).alias("_p")).select("_p.column", "_p.v")


def _column_stats(df: DataFrame, keys, cols, stats) -> DataFrame:
    """One row per group and numeric column: (keys..., column, ``stats`` of its finite values).

    ``stats`` maps names to aggregates of a column. All columns are aggregated
    in one pass over the rows; only the groups' results are unpivoted.
    """
    per_column = [F.struct(F.lit(c).alias("column"), *[f(finite(c)).alias(n) for n, f in stats.items()]) for c in cols]
    return df.groupBy(*keys).agg(F.array(*per_column).alias("_s")).select(*keys, F.explode("_s").alias("_s")).select(*keys, "_s.*")


# ---------------------------------------------------------------- selections


def extract(df: DataFrame, start=None, end=None, regions=None) -> DataFrame:
    """Rows with ``start <= date <= end`` and ``region_id`` in ``regions``; NULLs never match."""
    if start is not None:
        df = df.where(F.col("date") >= F.lit(start).cast("timestamp"))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(end).cast("timestamp"))
    if regions is not None:
        df = df.where(F.col("region_id").isin(*regions))
    return df


def dashboard_extract(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Summer 2024 rows of three regions."""
    return extract(_points(spark, lake_dir), "2024-06-01 00:00:00", "2024-08-31 23:59:59",
                   ["RG-CENTRO", "RG00-02", "RG00-03"])


def with_tiles(df: DataFrame, zoom: int) -> DataFrame:
    """Add the Web-Mercator ``tile_x``, ``tile_y`` of every point with coordinates."""
    return df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "date", "region_id", "latitude", "longitude", "value",
        tile_x("longitude", zoom).alias("tile_x"), tile_y("latitude", zoom).alias("tile_y"),
    )


def assign_tiles(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Zoom-10 map tile of every dashboard point."""
    return with_tiles(_points(spark, lake_dir), 10)


def in_tile(df: DataFrame, z: int, x: int, y: int) -> DataFrame:
    """Points inside one Web-Mercator tile, edges included (bounds are literals, so they reach the scan)."""
    west, south, east, north = tile_bounds(z, x, y)
    return df.where(F.col("longitude").between(west, east) & F.col("latitude").between(south, north))


def tile_points(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Dashboard points inside tile z=8, x=75, y=124."""
    return in_tile(_points(spark, lake_dir), 8, 75, 124)


# ---------------------------------------------------------------- roll-ups and profiles


def daily_rollups(df: DataFrame, cols=NUMERIC_COLUMNS) -> DataFrame:
    """Per UTC day, region and numeric column: n, mean, min, max, sample std (NULL for one value)."""
    rows = df.where(F.col("date").isNotNull() & F.col("region_id").isNotNull()).withColumn("day", F.to_date("date"))
    stats = {"n": F.count, "mean": F.avg, "min": F.min, "max": F.max, "std": F.stddev_samp}
    return _column_stats(rows, ("day", "region_id"), cols, stats).where(F.col("n") > 0)


def daily_rollup(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Daily per-region statistics of the dashboard's numeric columns."""
    return daily_rollups(_points(spark, lake_dir))


def region_rollups(df: DataFrame, cols=NUMERIC_COLUMNS) -> DataFrame:
    """Per region and numeric column: count, mean, min, max of finite values."""
    stats = {"count": F.count, "mean": F.avg, "min": F.min, "max": F.max}
    return _column_stats(df.where(F.col("region_id").isNotNull()), ("region_id",), cols, stats).where(F.col("count") > 0)


def region_rollup(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per-region statistics of the dashboard's numeric columns (choropleth table)."""
    return region_rollups(_points(spark, lake_dir))


def clusters(df: DataFrame, size: float = 0.1) -> DataFrame:
    """Points snapped to a ``size``-degree grid (half to even): count and value statistics per node."""
    v = finite("value")
    rows = df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return rows.groupBy(
        F.bround(F.col("latitude") / F.lit(size), 0).cast("bigint").alias("node_lat"),
        F.bround(F.col("longitude") / F.lit(size), 0).cast("bigint").alias("node_lon"),
    ).agg(F.count("*").alias("count"), F.avg(v).alias("mean"), F.min(v).alias("min"), F.max(v).alias("max")).select(
        "node_lat", "node_lon", (F.col("node_lat") * F.lit(size)).alias("lat"),
        (F.col("node_lon") * F.lit(size)).alias("lon"), "count", "mean", "min", "max",
    )


def grid_clusters(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Dashboard points clustered on a 0.1-degree grid."""
    return clusters(_points(spark, lake_dir))


def zoom_levels(df: DataFrame, first: int = 8, last: int = 19) -> DataFrame:
    """Points and value statistics of every map tile that holds a point, at all zoom levels.

    Points are grouped once, by tile of the last level. Tiles nest, so each of
    these groups then adds to one tile of every other level, and all levels
    are summed up together. Points beyond 85 degrees of latitude or off the map
    are left out.
    """
    v = finite("value")
    on_map = F.col("latitude").between(-85, 85) & (F.col("longitude") >= -180) & (F.col("longitude") < 180)
    tiles = df.where(on_map).groupBy(tile_x("longitude", last).alias("x"), tile_y("latitude", last).alias("y")).agg(
        F.count("*").alias("points"), F.sum("latitude").alias("lat"), F.sum("longitude").alias("lon"),
        F.count(v).alias("values"), F.sum(v).alias("total"), F.min(v).alias("min"), F.max(v).alias("max"))
    levels = tiles.withColumn("zoom", F.explode(F.sequence(F.lit(first), F.lit(last))))
    levels = levels.withColumn("tile_x", F.expr(f"shiftright(x, {last} - zoom)")).withColumn("tile_y", F.expr(f"shiftright(y, {last} - zoom)"))
    sums = levels.groupBy("zoom", "tile_x", "tile_y").agg(
        *[F.sum(c).alias(c) for c in ("points", "lat", "lon", "values", "total")], F.min("min").alias("min"), F.max("max").alias("max"))
    return sums.select("zoom", "tile_x", "tile_y", "points", (F.col("lat") / F.col("points")).alias("lat"), (F.col("lon") / F.col("points")).alias("lon"),
                       "values", F.try_divide("total", "values").alias("mean"), "min", "max")


def zoom_clusters(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Dashboard points clustered for every zoom level of the web map."""
    return zoom_levels(_points(spark, lake_dir))


def numeric_profile(df: DataFrame, cols=PROFILE_COLUMNS) -> DataFrame:
    """Per numeric column over finite values: mean, exact median, min, max, sample std, missing, total."""
    long = _long(df, cols)
    stats = long.groupBy("column").agg(
        F.avg("v").alias("mean"), F.min("v").alias("min"), F.max("v").alias("max"),
        F.stddev_samp("v").alias("std"), F.count_if(F.col("v").isNull()).alias("missing"),
        F.count("*").alias("total"),
    )
    med = exact_median(long, "column", "v").select("column", "median")
    return stats.join(med, "column", "left").select(
        "column", "mean", "median", "min", "max", "std", "missing", "total"
    )


def profile_numeric(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Profile of every numeric dashboard column."""
    return numeric_profile(_points(spark, lake_dir))


def categorical_profile(df: DataFrame, cols=TEXT_COLUMNS, max_distinct: int = 50, top: int = 10) -> DataFrame:
    """Top values of text columns with fewer than ``max_distinct`` distinct values, with distinct and null counts."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])
    long = df.select(F.explode(pairs).alias("_p")).select("_p.column", "_p.value")
    counts = long.groupBy("column", "value").agg(F.count("*").alias("count"))
    per_col = counts.groupBy("column").agg(
        F.count("value").alias("distinct"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("count"))), F.lit(0)).cast("bigint").alias("nulls"),
    ).where(F.col("distinct") < max_distinct)
    w = Window.partitionBy("column").orderBy(F.col("count").desc(), F.col("value").asc())
    ranked = counts.where(F.col("value").isNotNull()).join(per_col, "column").withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select(
        "column", F.col("rank").cast("int"), "value", "count", "distinct", "nulls"
    )


def profile_categorical(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Top values of the dashboard's low-cardinality text columns."""
    return categorical_profile(_points(spark, lake_dir))


# ---------------------------------------------------------------- samples


def sample_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Seeded sample of exactly 1,000 dashboard rows."""
    return sample_exact(_points(spark, lake_dir), 1000, 42)


def sample_stratified(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Seeded sample with an equal quota of rows from every region."""
    return stratified_sample(_points(spark, lake_dir), F.col("region_id"), 1000, 42)


def spatial_sample(df: DataFrame, n: int = 1000, size: float = 0.1, seed: int = 42) -> DataFrame:
    """Seeded sample spread across ``size``-degree grid nodes: an equal quota per node."""
    rows = df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    node = F.struct(F.bround(F.col("latitude") / F.lit(size), 0), F.bround(F.col("longitude") / F.lit(size), 0))
    quota = max(1, n // max(1, strata_count(rows, node)))
    return sample_quota(rows, node, quota, seed)


def sample_spatial(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Seeded sample spread evenly across 0.1-degree grid nodes."""
    return spatial_sample(_points(spark, lake_dir))


def heatmap(df: DataFrame, max_points: int = 5000, seed: int = 42) -> DataFrame:
    """At most ``max_points`` points with intensity min-max scaled to 0..1 (0.5 when constant)."""
    rows = df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    taken = sample_exact(rows, max_points, seed).select("latitude", "longitude", "value")
    # The sample holds at most ``max_points`` rows, so its min and max are
    # taken over one small partition instead of re-running the sample.
    whole = Window.partitionBy()
    v = finite("value")
    lo, hi = F.min(v).over(whole), F.max(v).over(whole)
    return taken.select(
        "latitude", "longitude", "value",
        F.when(v.isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.5)).otherwise((v - lo) / (hi - lo))
        .alias("intensity"),
    )


def heatmap_points(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Heat-map layer of at most 5,000 dashboard points."""
    return heatmap(_points(spark, lake_dir))


# ---------------------------------------------------------------- series


def region_series(df: DataFrame) -> DataFrame:
    """Each region's whole series as one date-sorted list of (date, value) points.

    The list is the result itself, so a region's points meet in one row;
    use it for chart-sized series (or after downsampling).
    """
    rows = df.where(F.col("region_id").isNotNull() & F.col("date").isNotNull())
    pts = rows.groupBy("region_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("date").alias("date"), finite("value").alias("value")))).alias("points")
    )
    return pts.select("region_id", F.size("points").cast("bigint").alias("n"), "points")


def collect_series(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each region's dashboard series as one sorted list."""
    return region_series(_points(spark, lake_dir))


def _chart_points(df: DataFrame) -> DataFrame:
    return df.where(F.col("region_id").isNotNull() & F.col("date").isNotNull()).select(
        "region_id", "date", finite("value").alias("value")
    ).where(F.col("value").isNotNull())


def downsample_lttb(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every region's series reduced to at most 5,000 points by Largest-Triangle-Three-Buckets."""
    return lttb(_chart_points(_points(spark, lake_dir)), "region_id", "date", "value", 5000)


def downsample_minmax(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every region's series reduced to the first min and max of each of 200 runs."""
    pts = _chart_points(_points(spark, lake_dir))
    return minmax_runs(pts, "region_id", [F.col("date"), F.col("value")], "value", 200).select(
        "region_id", "pos", "date", "value"
    )


def paginate_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Page 3 (size 100) of the forecast table in a stable order."""
    fc = read_table(spark, lake_dir, "forecasts").select(
        "issued_at", "cell_id", "var", "scale", "horizon", F.col("value").cast("double").alias("value")
    )
    order = [F.col(c).asc() for c in ("issued_at", "cell_id", "var", "scale", "horizon")] + [F.col("value").asc_nulls_first()]
    return paginate(fc, order, page=3, size=100)


# ---------------------------------------------------------------- reference SQL (DuckDB), compared in the tests


def _long_sql(keep: str, where: str) -> str:
    parts = [f"""SELECT {keep}'{c}' AS "column", {sq.fin(c)} AS v FROM dashboard_points WHERE {where}"""
             for c in NUMERIC_COLUMNS]
    return "(" + " UNION ALL ".join(parts) + ")"


DASHBOARD_EXTRACT_SQL = """
SELECT * FROM dashboard_points WHERE date >= TIMESTAMPTZ '2024-06-01 00:00:00+00'
  AND date <= TIMESTAMPTZ '2024-08-31 23:59:59+00' AND region_id IN ('RG-CENTRO', 'RG00-02', 'RG00-03')
"""

DAILY_ROLLUP_SQL = f"""
SELECT day, region_id, "column", count(v) AS n, avg(v) AS mean, min(v) AS min, max(v) AS max, stddev_samp(v) AS std
FROM {_long_sql(sq.day('date') + ' AS day, region_id, ', 'date IS NOT NULL AND region_id IS NOT NULL')}
WHERE v IS NOT NULL GROUP BY day, region_id, "column"
"""

REGION_ROLLUP_SQL = f"""
SELECT region_id, "column", count(v) AS count, avg(v) AS mean, min(v) AS min, max(v) AS max
FROM {_long_sql('region_id, ', 'region_id IS NOT NULL')} WHERE v IS NOT NULL GROUP BY region_id, "column"
"""

GRID_CLUSTERS_SQL = f"""
WITH r AS (SELECT CAST(round_even(latitude / 0.1, 0) AS BIGINT) AS node_lat,
             CAST(round_even(longitude / 0.1, 0) AS BIGINT) AS node_lon, {sq.fin('value')} AS v
           FROM dashboard_points WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT node_lat, node_lon, node_lat * 0.1 AS lat, node_lon * 0.1 AS lon, count(*) AS count, avg(v) AS mean,
       min(v) AS min, max(v) AS max FROM r GROUP BY node_lat, node_lon
"""

PROFILE_NUMERIC_SQL = (
    """SELECT "column", avg(v) AS mean, quantile_cont(v, 0.5) AS median, min(v) AS min, max(v) AS max, """
    """stddev_samp(v) AS std, count(*) - count(v) AS missing, count(*) AS total FROM ("""
    + " UNION ALL ".join(f"""SELECT '{c}' AS "column", {sq.fin(c)} AS v FROM dashboard_points""" for c in PROFILE_COLUMNS)
    + ') GROUP BY "column"'
)

PROFILE_CATEGORICAL_SQL = """
WITH l AS (SELECT 'region_id' AS "column", region_id AS value FROM dashboard_points
           UNION ALL SELECT 'station_type', station_type FROM dashboard_points),
c AS (SELECT "column", value, count(*) AS count FROM l GROUP BY "column", value),
p AS (SELECT "column", count(value) AS "distinct", coalesce(sum(count) FILTER (WHERE value IS NULL), 0) AS nulls
      FROM c GROUP BY "column" HAVING count(value) < 50),
r AS (SELECT c.*, p."distinct", p.nulls, row_number() OVER (PARTITION BY c."column" ORDER BY c.count DESC, c.value) AS rank
      FROM c JOIN p USING ("column") WHERE c.value IS NOT NULL)
SELECT "column", CAST(rank AS INTEGER) AS rank, value, count, "distinct", CAST(nulls AS BIGINT) AS nulls FROM r WHERE rank <= 10
"""

ASSIGN_TILES_SQL = """
SELECT date, region_id, latitude, longitude, value,
  CAST(floor((longitude + 180) / 360 * 1024) AS INTEGER) AS tile_x,
  CAST(floor((1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2 * 1024) AS INTEGER) AS tile_y
FROM dashboard_points WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

TILE_POINTS_SQL = """
SELECT * FROM dashboard_points WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND longitude BETWEEN 75 / 256 * 360 - 180 AND 76 / 256 * 360 - 180
  AND latitude BETWEEN degrees(atan(sinh(pi() * (1 - 2 * 125 / 256)))) AND degrees(atan(sinh(pi() * (1 - 2 * 124 / 256))))
"""

COLLECT_SERIES_SQL = f"""
SELECT region_id, count(*) AS n,
  list({{'date': date, 'value': {sq.fin('value')}}} ORDER BY date, {sq.fin('value')} NULLS FIRST) AS points
FROM dashboard_points WHERE region_id IS NOT NULL AND date IS NOT NULL GROUP BY region_id
"""

PAGINATE_ROWS_SQL = """
WITH o AS (SELECT issued_at, cell_id, var, scale, horizon, CAST(value AS DOUBLE) AS value FROM forecasts
           ORDER BY issued_at, cell_id, var, scale, horizon, value NULLS FIRST LIMIT 100 OFFSET 200),
t AS (SELECT count(*) AS total_rows FROM forecasts)
SELECT o.*, t.total_rows, CAST(ceil(t.total_rows / 100) AS BIGINT) AS total_pages FROM o, t
"""

DOWNSAMPLE_MINMAX_SQL = f"""
WITH p AS (SELECT region_id, date, {sq.fin('value')} AS value FROM dashboard_points
           WHERE region_id IS NOT NULL AND date IS NOT NULL AND isfinite(CAST(value AS DOUBLE))),
k AS (SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY date, value) - 1 AS pos,
        count(*) OVER (PARTITION BY region_id) AS n FROM p),
r AS (SELECT *, CASE WHEN n <= 400 THEN pos ELSE least(floor(pos / floor(n / 200)), 199) END AS run FROM k),
m AS (SELECT *, row_number() OVER (PARTITION BY region_id, run ORDER BY value, pos) AS lo,
        row_number() OVER (PARTITION BY region_id, run ORDER BY value DESC, pos) AS hi FROM r)
SELECT region_id, pos, date, value FROM m WHERE lo = 1 OR hi = 1
"""

ZOOM_CLUSTERS_SQL = f"""
WITH p AS (SELECT *, radians(latitude) AS phi, {sq.fin('value')} AS v FROM dashboard_points
           WHERE latitude BETWEEN -85 AND 85 AND longitude >= -180 AND longitude < 180)
SELECT CAST(z AS INT) AS zoom, CAST(floor((longitude + 180) / 360 * 2 ** z) AS INT) AS tile_x,
       CAST(floor((1 - ln(tan(phi) + 1 / cos(phi)) / pi()) / 2 * 2 ** z) AS INT) AS tile_y, count(*) AS points,
       avg(latitude) AS lat, avg(longitude) AS lon, count(v) AS values, avg(v) AS mean, min(v) AS min, max(v) AS max
FROM p, range(8, 20) r(z) GROUP BY ALL
"""
