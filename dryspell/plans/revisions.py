"""How forecasts of the same month change from issue to issue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dryspell.functions.names import month_start
from dryspell.functions.values import finite
from dryspell.plans import sqltext as sq
from dryspell.sources.tables import read_table


def revisions(forecasts: DataFrame) -> DataFrame:
    """Each forecast of a cell, index and target month with the one before it, from the previous issue that has one.

    Repeated rows are averaged. If an issue has several horizons for a month,
    the shortest counts. A value on the edge of the earlier uncertainty band is
    inside it; without a value or a band the answer is null.
    """
    merged = forecasts.groupBy("issued_at", "cell_id", "var", "scale", "horizon").agg(
        month_start(F.min("date")).alias("target_month"), *[F.avg(finite(c)).alias(c) for c in ("value", "q1", "q3")])
    target = ["cell_id", "var", "scale", "target_month"]
    merged = merged.groupBy("issued_at", *target).agg(F.min(F.struct("horizon", "value", "q1", "q3")).alias("x")).select("issued_at", *target, "x.*")
    versions = Window.partitionBy(*target).orderBy("issued_at")
    out = merged.withColumn("revision", F.row_number().over(versions)).withColumn(
        "before", F.lag(F.struct("issued_at", "value", "q1", "q3")).over(versions))
    value, low, high = F.col("value"), F.col("before.q1"), F.col("before.q3")
    known = value.isNotNull() & low.isNotNull() & high.isNotNull()
    return out.select(
        "issued_at", *target, "horizon", "value", "revision", F.col("before.issued_at").alias("previous_issue"),
        F.col("before.value").alias("previous_value"), (value - F.col("before.value")).alias("change"),
        F.when(known, (value < low) | (value > high)).alias("outside_band"))


def forecast_revisions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How each new forecast issue revised the one before it."""
    return revisions(read_table(spark, lake_dir, "forecasts"))


FORECAST_REVISIONS_SQL = f"""
WITH m AS (SELECT issued_at, cell_id, var, scale, horizon, CAST(date_trunc('month', min({sq.day('date')})) AS DATE) AS target_month,
                  avg({sq.fin('value')}) AS value, avg({sq.fin('q1')}) AS q1, avg({sq.fin('q3')}) AS q3 FROM forecasts GROUP BY ALL),
s AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY issued_at, cell_id, var, scale, target_month ORDER BY horizon) = 1),
r AS (SELECT *, CAST(row_number() OVER w AS INT) AS revision, lag(issued_at) OVER w AS previous_issue, lag(value) OVER w AS previous_value,
             lag(q1) OVER w AS a, lag(q3) OVER w AS b FROM s WINDOW w AS (PARTITION BY cell_id, var, scale, target_month ORDER BY issued_at))
SELECT issued_at, cell_id, var, scale, target_month, horizon, value, revision, previous_issue, previous_value, value - previous_value AS change,
       CASE WHEN value IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL THEN value < a OR value > b END AS outside_band
FROM r
"""
