"""Delta deliveries applied as they arrive.

Delivery files land in an inbox folder. A file-source stream picks them up
and ``foreachBatch`` folds each micro-batch into the updates tier, written as
the next version directory. A late correction overwrites its key however old
it is, so there is no watermark; the tier's rows keep their delivery number
and the fold ranks by it, so the result does not depend on arrival order.

Restarts resume from the stream checkpoint. A micro-batch that was already
committed (recorded next to the versions, by stream and batch) is skipped if
Spark replays it, and re-applying a delivery's rows leaves the tier unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dryspell.operators.sizing import broadcast_if_small
from dryspell.operators.zonal import cell_weights
from dryspell.plans.upkeep import OBS_COLUMNS, apply_deliveries, current_view, fold_delivery, write_dataset
from dryspell.functions.names import is_monthly, month_start, var_is
from dryspell.functions.values import finite
from dryspell.sources.storage import batch_marker, latest_version, next_version_path, read_marker, write_marker

UPDATE_SCHEMA = T.StructType(
    [T.StructField("delivery", T.IntegerType()), T.StructField("received_at", T.TimestampType())]
    + [
        T.StructField(c, t)
        for c, t in (
            ("ds", T.StringType()), ("freq", T.StringType()), ("date", T.TimestampType()),
            ("cell_id", T.StringType()), ("lon", T.DoubleType()), ("lat", T.DoubleType()),
            ("elevation", T.DoubleType()), ("kind", T.StringType()), ("var", T.StringType()),
            ("source", T.StringType()), ("scale", T.IntegerType()), ("value", T.FloatType()),
            ("conf_interp", T.DoubleType()), ("conf_flag", T.IntegerType()), ("n_used", T.IntegerType()),
            ("neff", T.DoubleType()),
        )
    ]
)


def _delivery_stream(spark: SparkSession, inbox: str, schema: T.StructType) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(inbox)
    )


def stream_deltas(spark: SparkSession, inbox: str, tier_root: str, checkpoint: str,
                  schema: T.StructType = UPDATE_SCHEMA) -> str | None:
    """Apply every delivery file present in ``inbox`` to the updates tier, then stop.

    Runs with ``availableNow``: each run processes the files that arrived
    since the last one (from ``checkpoint``), writes one tier version for each
    delivery among them, and returns the newest. Schedule it whenever deliveries arrive.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        marker = batch_marker(spark, tier_root, checkpoint, batch_id)
        if read_marker(spark, marker) is None:
            path = apply_deliveries(spark, batch.select(*OBS_COLUMNS, "delivery"), tier_root)
            write_marker(spark, marker, path or "")

    q = (
        _delivery_stream(spark, inbox, schema).writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    v = latest_version(spark, tier_root)
    return v[1] if v else None


# ---------------------------------------------------------------- zone monthly means


def in_months(col: str, months) -> F.Column:
    """``col`` (a timestamp) falls in one of ``months`` (first days).

    Months are looked up in one set. Beside it stand the date ranges that hold
    them, for the scan; months up to a year apart share one, so they stay few.
    """
    spans = []
    for m in sorted(months):
        if spans and (m - spans[-1][1]).days <= 366:
            spans[-1][1] = m
        else:
            spans.append([m, m])
    near = F.lit(False)
    for first, last in spans:
        near = near | ((F.col(col) >= F.lit(first).cast("timestamp")) & (F.col(col) < F.add_months(F.lit(last), 1).cast("timestamp")))
    return near & month_start(col).isin(*months)


def zone_month_means(current: DataFrame, weights: DataFrame, product="CHIRPS", source="SAT_RAW",
                     months=None) -> DataFrame:
    """Per zone and month: area-weighted mean of the cells' mean finite monthly precipitation.

    With ``months`` (a list of month first days), only those months are
    computed, and their date ranges are pushed to the Parquet scan.
    """
    rows = current.where(
        (F.col("ds") == product) & (F.col("source") == source) & var_is("var", "precip") & is_monthly("freq")
    )
    if months is not None:
        rows = rows.where(in_months("date", months))
    rows = rows.select("cell_id", month_start("date").alias("month"), finite("value").alias("v"))
    cellm = rows.where(F.col("v").isNotNull()).groupBy("cell_id", "month").agg(F.avg("v").alias("v"))
    j = cellm.join(broadcast_if_small(weights), "cell_id")
    return j.groupBy("zone_id", "month").agg(
        F.try_divide(F.sum(F.col("v") * F.col("area_m2")), F.sum("area_m2")).alias("value"),
        F.count("*").alias("cell_count"),
    ).select(F.col("zone_id").cast("int"), "month", "value", "cell_count")


def _monthly_rainfall(obs: DataFrame, months=None) -> DataFrame:
    """Monthly satellite rainfall of every product, whose rows can replace each other: the key has no product."""
    rows = obs.where((F.col("source") == "SAT_RAW") & var_is("var", "precip") & is_monthly("freq"))
    return rows if months is None else rows.where(in_months("date", months))


def _one_per_key(base: DataFrame) -> DataFrame:
    """Base rows reduced to one per key, the largest finite value of repeated ones."""
    return fold_delivery(None, base.withColumn("delivery", F.lit(0))).select(*OBS_COLUMNS)


def stream_zone_means(spark: SparkSession, base: DataFrame, cells: DataFrame, zone_weights: DataFrame,
                      inbox: str, root: str, checkpoint: str, schema: T.StructType = UPDATE_SCHEMA) -> str:
    """Keep the zone-month precipitation table current while deliveries stream in.

    The first run computes the table from the base, one row per key. Each
    micro-batch folds its deliveries into the updates tier, then recomputes
    only the months with a key the batch touched, whatever the product (from
    base + tier, updates winning), and writes the table with those months
    replaced as the next version.
    """
    weights = cell_weights(cells, zone_weights)
    tier_root, table_root = f"{root}/updates", f"{root}/zone_means"
    if latest_version(spark, table_root) is None:
        _, p = next_version_path(spark, table_root)
        write_dataset(zone_month_means(_one_per_key(_monthly_rainfall(base)), weights), p)

    def apply(batch: DataFrame, batch_id: int) -> None:
        marker = batch_marker(spark, table_root, checkpoint, batch_id)
        if read_marker(spark, marker) is not None:
            return
        rows = batch.select(*OBS_COLUMNS, "delivery")
        tier_path = apply_deliveries(spark, rows, tier_root)
        if tier_path is None:
            return
        # The months a delivery touches: a short list (one per calendar month at most).
        touched = sorted(r[0] for r in _monthly_rainfall(rows).select(month_start("date").alias("month")).distinct().collect())
        current = current_view(_one_per_key(_monthly_rainfall(base, touched)),
                               _monthly_rainfall(spark.read.parquet(tier_path), touched))
        fresh = zone_month_means(current, weights, months=touched)
        previous = spark.read.parquet(latest_version(spark, table_root)[1])
        stale = F.col("month").isin(*touched) if touched else F.lit(False)
        table = previous.where(~stale).unionByName(fresh).select(
            "zone_id", "month", "value", "cell_count"
        )
        _, p = next_version_path(spark, table_root)
        write_dataset(table, p)
        write_marker(spark, marker, p)

    q = (
        _delivery_stream(spark, inbox, schema).writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return latest_version(spark, table_root)[1]
