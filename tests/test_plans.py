"""Physical-plan checks: filters reach the scan, dimensions are broadcast, work stays in the JVM."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from dryspell.operators.sizing import partitions_for
from dryspell.plans import dashboard, episodes, forecast, grid, history, rainfall, upkeep
from dryspell.streaming.deltas import UPDATE_SCHEMA
from oracle import normalized


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_index_filters_reach_the_parquet_scan(spark, sf001):
    p = plan_text(history.cell_series(spark, sf001))
    pushed = p.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    for f in ("EqualTo(ds,CHIRPS)", "EqualTo(scale,3)", "EqualTo(freq,M)", "IsNotNull(cell_id)"):
        assert f in pushed
    assert "ReadSchema: struct<ds:string,freq:string,date:timestamp,cell_id:string,var:string,source:string,scale:int" in p
    assert "elevation" not in p.split("ReadSchema:", 1)[1].split("\n", 1)[0]


def test_zone_weights_are_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan_text(history.zone_series(spark, sf001))
    assert "BroadcastHashJoin" in plan_text(forecast.forecast_zone_series(spark, sf001))


@pytest.mark.parametrize("query", [
    history.zone_map, history.grid_map, forecast.forecast_anomaly,
    dashboard.sample_stratified, grid.station_nearest_cell,
])
def test_no_python_in_the_plan(spark, sf001, query):
    p = plan_text(query(spark, sf001))
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert op not in p


def test_no_cartesian_products(spark, sf001):
    for q in (history.zone_map, history.grid_map, forecast.forecast_zone_map, grid.zone_coverage, grid.child_cells,
              rainfall.fill_rainfall_gaps, rainfall.rainfall_outlook, episodes.drought_episodes):
        p = plan_text(q(spark, sf001))
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


@pytest.mark.parametrize("query", [
    history.zone_series, history.grid_map, forecast.forecast_map,
    dashboard.downsample_minmax, dashboard.sample_stratified,
])
def test_results_do_not_depend_on_partition_count(spark, sf001, query):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = normalized([tuple(r) for r in query(spark, sf001).collect()])
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = normalized([tuple(r) for r in query(spark, sf001).collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def _row_key(r):
    return (r.g, r.x, r.y, r.pos, r._n)


def test_series_positions_for_a_hot_group_match_row_number(spark):
    from pyspark.sql import functions as F
    from pyspark.sql.window import Window

    from dryspell.operators.downsample import series_positions

    # One group holds a third of the rows; ties in the order are deliberate.
    rows = [("hot", i // 3, float(i % 7)) for i in range(3000)] + [(f"g{i % 20}", i, 1.0) for i in range(6000)]
    df = spark.createDataFrame(rows, "g string, x long, y double").repartition(16)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = series_positions(df, "g", [F.col("x"), F.col("y")]).select("g", "x", "y", "pos", "_n")
        want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("x", "y")) - 1).withColumn(
            "_n", F.count("*").over(Window.partitionBy("g")))
        assert sorted(map(_row_key, got.collect())) == sorted(map(_row_key, want.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("query", [history.cell_series, history.monthly_mean, history.value_stats, history.zone_series])
def test_series_aggregate_partially_before_the_shuffle(spark, sf001, query):
    p = plan_text(query(spark, sf001))
    assert "partial_" in p


@pytest.fixture(scope="module")
def five_million_rows(spark):
    """Observations that are only planned; their values don't matter."""
    kept = [f for f in UPDATE_SCHEMA.fields if f.name not in ("delivery", "received_at")]
    return spark.range(5_000_000).select(*[(F.col("id") % 3).cast(f.dataType).alias(f.name) for f in kept])


def test_tasks_of_the_variable_series_get_a_bounded_number_of_rows(five_million_rows):
    assert f", {rows_dealt(five_million_rows)}), REPARTITION_BY_NUM" in plan_text(history.default_source_series(five_million_rows))


def test_tasks_that_write_clean_observations_get_a_bounded_number_of_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upkeep, "partitions_for", lambda table: table.count() // 1000)
    clean = spark.range(40_000).selectExpr("'CHIRPS' ds", "'precip' var", "concat('c', id % 1000) cell_id", "date_add(date'2000-01-01', int(id / 1000)) date")
    assert len(spark.read.parquet(upkeep.write_clean_observations(clean, f"{tmp_path}/clean")).inputFiles()) > 30


def rows_dealt(table):
    n = partitions_for(table)
    assert table.count() / n <= 250_000
    return n
