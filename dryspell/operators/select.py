"""Row selections of the observation, forecast and station tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dryspell.functions.names import INDEX_VARS, freq_is, normalize_freq, normalize_var, var_is
from dryspell.operators.keys import null_safe_join
from dryspell.operators.sizing import broadcast_if_small
from dryspell.functions.values import finite


def select_series(
    obs: DataFrame,
    product: str | None = None,
    var: str | None = None,
    scale: int | None = None,
    freq: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Rows of one product, variable, scale, frequency and source.

    Names compare normalised (trimmed, any case, precipitation aliases). The
    scale filters indices only, and never PDSI, which is stored as 0 or 1 by
    product. An index has exactly the frequency ``freq``; variables also go by its
    other spellings. ``None`` means no filter on that column.
    """
    cond = F.lit(True)
    if product is not None:
        cond = cond & (F.col("ds") == F.lit(product))
    if var is not None:
        cond = cond & var_is("var", var)
        if scale is not None and var.strip().upper() in INDEX_VARS and var.strip().upper() != "PDSI":
            cond = cond & (F.col("scale") == F.lit(scale))
    if freq is not None:
        is_index = var is not None and var.strip().upper() in INDEX_VARS
        cond = cond & ((F.col("freq") == F.lit(freq)) if is_index else freq_is("freq", freq))
    if source is not None:
        cond = cond & (F.col("source") == F.lit(source))
    return obs.where(cond)


def prefer_source(df: DataFrame, source: str, by=None) -> DataFrame:
    """Keep the rows of ``source`` if any row has it; otherwise keep every source.

    Without ``by`` the check is global: an EXISTS subquery, evaluated once
    and stopping at the first matching row. With ``by`` (a cell, a product
    and variable ...) it is made per group: a small per-group aggregate
    joined back after a size check.
    """
    is_src = F.col("source") == F.lit(source)
    if not by:
        has = df.where(is_src).exists()
        return df.where(~has | is_src)
    by = [by] if isinstance(by, str) else list(by)
    flags = df.groupBy(*by).agg(F.max(F.coalesce(is_src, F.lit(False))).alias("_has"))
    out = null_safe_join(df, broadcast_if_small(flags), by, "inner")
    return out.where(~F.col("_has") | is_src).drop("_has")


def select_period(df: DataFrame, col: str = "date", start=None, end=None) -> DataFrame:
    """One date (``start == end``) or a closed range of whole days, also of timestamps; ``start > end`` is an error."""
    if start is not None and end is not None and str(start) > str(end):
        raise ValueError(f"start {start} is after end {end}")
    if start is not None:
        df = df.where(F.col(col) >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col(col) < F.date_add(F.lit(end).cast("date"), 1))
    return df


def select_bbox(df: DataFrame, min_lat=None, max_lat=None, min_lon=None, max_lon=None, lat="lat", lon="lon") -> DataFrame:
    """Closed bounding box; an open side defaults to +/-90 or +/-180 (0 is a real bound)."""
    lo_lat = -90.0 if min_lat is None else min_lat
    hi_lat = 90.0 if max_lat is None else max_lat
    lo_lon = -180.0 if min_lon is None else min_lon
    hi_lon = 180.0 if max_lon is None else max_lon
    return df.where(F.col(lat).between(lo_lat, hi_lat) & F.col(lon).between(lo_lon, hi_lon))


def select_events(df: DataFrame, start, end, start_col: str = "date", end_col: str = "end_date") -> DataFrame:
    """Events overlapping the closed range [start, end]."""
    return df.where((F.col(start_col) <= F.lit(end).cast("date")) & (F.col(end_col) >= F.lit(start).cast("date")))


def clean_values(df: DataFrame, cols) -> DataFrame:
    """Cast to double; NaN and +/-Inf become NULL."""
    for c in cols:
        df = df.withColumn(c, finite(c))
    return df


def select_frequency(obs: DataFrame, freq: str | None = None) -> DataFrame:
    """Keep one frequency per variable.

    Indices use ``M``. Other variables use the requested frequency if they
    have it, else their only one, else ``D``. The choice is a small
    per-variable aggregate joined back.
    """
    rows = obs.withColumn("_v", normalize_var("var")).withColumn("_f", normalize_freq("freq"))
    avail = rows.groupBy("_v").agg(F.collect_set("_f").alias("_fs"))
    want = F.lit(freq.strip().upper() if freq else None).cast("string")
    chosen = avail.select(
        "_v",
        F.when(F.col("_v").isin(*INDEX_VARS), F.lit("M"))
        .when(want.isNotNull() & F.array_contains("_fs", want), want)
        .when(F.size("_fs") == 1, F.element_at("_fs", 1))
        .otherwise(F.lit("D")).alias("_use"),
    )
    return rows.join(broadcast_if_small(chosen), "_v").where(F.col("_f") == F.col("_use")).drop("_v", "_f", "_use")


def select_cell(df: DataFrame, cell_id: str | None = None, lat: float | None = None, lon: float | None = None,
                tol: float = 1e-4) -> DataFrame:
    """One cell: by exact id when the table has ``cell_id`` and an id is given, else by lat/lon within ``tol``."""
    if cell_id is not None and "cell_id" in df.columns:
        return df.where(F.col("cell_id") == F.lit(cell_id))
    if lat is None or lon is None:
        if cell_id is None:
            raise ValueError("give a cell id or a latitude and longitude")
        lon, lat = (float(p) for p in cell_id.split("_"))
    return df.where(F.col("lat").between(lat - tol, lat + tol) & F.col("lon").between(lon - tol, lon + tol))


def preferred_source_stats(rows: DataFrame, source: str, by=("date", "cell_id"), value: str = "v",
                           extra_min=("lat", "lon")) -> DataFrame:
    """Per ``by`` group: rows, finite values, their mean and the smallest ``extra_min`` columns,
    counting only ``source`` rows if any row has that source, else every row.

    One aggregation over one scan computes both versions side by side; the
    global "does any row have the source" check is an EXISTS subquery (it
    stops at the first matching row, and the source predicate reaches the
    Parquet scan), referenced once to pick the version.
    """
    by = list(by)
    is_src = F.coalesce(F.col("source") == F.lit(source), F.lit(False))
    v = F.col(value)
    agg = rows.groupBy(*by).agg(
        F.count_if(is_src).alias("_n_s"), F.count(F.when(is_src, v)).alias("_f_s"),
        F.sum(F.when(is_src, v)).alias("_s_s"),
        *[F.min(F.when(is_src, F.col(c))).alias(f"_{c}_s") for c in extra_min],
        F.count("*").alias("_n_a"), F.count(v).alias("_f_a"), F.sum(v).alias("_s_a"),
        *[F.min(c).alias(f"_{c}_a") for c in extra_min],
    )
    has = rows.where(F.col("source") == F.lit(source)).exists()
    variants = F.array(
        F.struct(F.lit(True).alias("src"), F.col("_n_s").alias("records"), F.col("_f_s").alias("finite"),
                 F.col("_s_s").alias("total"), *[F.col(f"_{c}_s").alias(c) for c in extra_min]),
        F.struct(F.lit(False).alias("src"), F.col("_n_a").alias("records"), F.col("_f_a").alias("finite"),
                 F.col("_s_a").alias("total"), *[F.col(f"_{c}_a").alias(c) for c in extra_min]),
    )
    picked = agg.select(*by, F.explode(variants).alias("_x")).where(F.col("_x.src") == has)
    return picked.where(F.col("_x.records") > 0).select(
        *by, F.col("_x.records").alias("records"), F.col("_x.finite").alias("finite"),
        F.try_divide(F.col("_x.total"), F.col("_x.finite")).alias("value"), *[F.col(f"_x.{c}").alias(c) for c in extra_min],
    )
