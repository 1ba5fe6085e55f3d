"""Sampling contracts, export round trips and file inventory."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

from dryspell.plans import dashboard, exports, history
from dryspell.sources.tables import read_table


def _key(v):
    return "nan" if isinstance(v, float) and v != v else v


def _multiset(df):
    return Counter(tuple(_key(v) for v in r) for r in df.collect())


def test_sample_rows_is_exact_deterministic_and_a_submultiset(spark, sf001):
    pts = read_table(spark, sf001, "dashboard_points")
    a = dashboard.sample_rows(spark, sf001)
    b = dashboard.sample_rows(spark, sf001)
    ma, mb, mp = _multiset(a), _multiset(b), _multiset(pts)
    assert sum(ma.values()) == min(1000, pts.count())
    assert ma == mb
    assert all(mp[k] >= v for k, v in ma.items())


def test_small_table_passes_through_whole(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "x int, y string")
    from dryspell.operators.sample import sample_exact
    assert _multiset(sample_exact(df, 10)) == _multiset(df)


def test_stratified_sample_takes_the_quota_from_every_stratum(spark, sf001):
    pts = read_table(spark, sf001, "dashboard_points")
    strata = pts.select("region_id").distinct().count()
    quota = max(1, 1000 // strata)
    got = dashboard.sample_stratified(spark, sf001).groupBy("region_id").count()
    sizes = dict((r[0], r[1]) for r in pts.groupBy("region_id").count().collect())
    for r in got.collect():
        assert r["count"] == min(quota, sizes[r.region_id])
    assert got.count() == strata


def test_spatial_sample_quota_per_node(spark, sf001):
    s = dashboard.sample_spatial(spark, sf001)
    node = [F.bround(F.col("latitude") / 0.1, 0), F.bround(F.col("longitude") / 0.1, 0)]
    pts = read_table(spark, sf001, "dashboard_points").where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    n_nodes = pts.select(*node).distinct().count()
    quota = max(1, 1000 // n_nodes)
    sizes = {tuple(r[:2]): r[2] for r in pts.groupBy(*node).count().collect()}
    for r in s.groupBy(*node).count().collect():
        assert r[2] == min(quota, sizes[tuple(r[:2])])


def test_heatmap_scales_between_zero_and_one(spark, sf001):
    h = dashboard.heatmap_points(spark, sf001)
    assert h.count() == 5000
    stats = h.select(F.min("intensity"), F.max("intensity")).first()
    assert stats[0] == 0.0 and stats[1] == 1.0


def test_series_csv_round_trip(spark, sf001):
    back = exports.export_series_csv(spark, sf001)
    series = history.cell_series(spark, sf001).select("cell_id", "date", "value", "category")
    assert _multiset(back.drop("quality")) == _multiset(series)
    assert {r[0] for r in back.select("quality").distinct().collect()} == {"good"}


def test_json_records_keep_nulls(spark, sf001):
    path_rows = exports.export_json_records(spark, sf001)
    assert path_rows.where(F.col("value").isNull()).count() > 0
    zm = history.zone_map(spark, sf001)
    assert path_rows.count() == zm.count()


def test_geojson_features_parse(spark, sf001):
    feats = [json.loads(r.feature) for r in exports.points_geojson(spark, sf001).limit(50).collect()]
    for f in feats:
        assert f["type"] == "Feature" and f["geometry"]["type"] == "Point"
        assert set(f["properties"]) == {"date", "region_id", "value", "precip_mm", "temp_c", "station_type"}


def test_read_dataset_handles_nanosecond_timestamps_and_aligns_columns(spark):
    import os
    import tempfile

    import pyarrow as pa
    import pyarrow.parquet as pq

    from dryspell.sources.tables import read_dataset

    d = tempfile.mkdtemp(prefix="nanos-")
    ns = pa.array([1_704_067_200_123_456_789], type=pa.timestamp("ns", tz="UTC"))
    pq.write_table(pa.table({"date": ns, "value": pa.array([1.5])}), os.path.join(d, "a.parquet"))
    us = pa.array([1_704_153_600_000_000], type=pa.timestamp("us", tz="UTC"))
    pq.write_table(pa.table({"date": us, "cell_id": pa.array(["c"])}), os.path.join(d, "b.parquet"))
    df = read_dataset(spark, [os.path.join(d, "a.parquet"), os.path.join(d, "b.parquet")])
    rows = sorted(df.select("date", "value", "cell_id").collect(), key=lambda r: r.date)
    assert [r.date.isoformat() for r in rows] == ["2024-01-01T00:00:00.123456", "2024-01-02T00:00:00"]
    assert rows[0].value == 1.5 and rows[0].cell_id is None and rows[1].cell_id == "c"
