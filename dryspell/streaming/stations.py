"""Station index files ingested continuously, replays collapsing by natural key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dryspell.plans.stations import STATION_COLUMNS, dedup_station_rows, normalize_station_rows
from dryspell.plans.upkeep import write_dataset
from dryspell.sources.storage import batch_marker, latest_version, next_version_path, read_marker, write_marker

STATION_FILE_SCHEMA = T.StructType(
    [
        T.StructField("row_no", T.LongType()), T.StructField("codigo", T.StringType()),
        T.StructField("latitud", T.DoubleType()), T.StructField("longitud", T.DoubleType()),
        T.StructField("indice", T.StringType()), T.StructField("escala", T.IntegerType()),
        T.StructField("umbral", T.FloatType()), T.StructField("fecha_inicial", T.TimestampType()),
        T.StructField("fecha_final", T.TimestampType()), T.StructField("duracion", T.IntegerType()),
        T.StructField("valor", T.FloatType()),
    ]
)


def stream_station_files(spark: SparkSession, inbox: str, root: str, checkpoint: str,
                         schema: T.StructType = STATION_FILE_SCHEMA) -> str | None:
    """Merge every station file present in ``inbox`` into the deduplicated station table, then stop.

    Each micro-batch is unioned with the newest table version and reduced to
    one row per natural key (largest row id), written as the next version.
    The reduction is idempotent, so a replayed file or batch changes nothing.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        marker = batch_marker(spark, root, checkpoint, batch_id)
        if read_marker(spark, marker) is not None:
            return
        rows = normalize_station_rows(batch)
        current = latest_version(spark, root)
        if current:
            rows = spark.read.parquet(current[1]).select(*STATION_COLUMNS).unionByName(rows)
        _, p = next_version_path(spark, root)
        write_dataset(dedup_station_rows(rows), p)
        write_marker(spark, marker, p)

    q = (
        spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(inbox)
        .writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    v = latest_version(spark, root)
    return v[1] if v else None
