"""Upserts, tiers, compaction, ingest gates and streaming: invariants checked on the lake tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dryspell.plans import upkeep
from dryspell.plans.upkeep import OBS_COLUMNS
from dryspell.sources.contracts import SchemaError
from dryspell.streaming.deltas import stream_deltas
from dryspell.streaming.stations import stream_station_files
from dryspell.sources.tables import read_table
from oracle import normalized


def rows_of(df):
    return normalized([tuple(r) for r in df.select(*OBS_COLUMNS).collect()])


def key_count(df):
    return df.select(*upkeep.OBSERVATION_KEY).distinct().count()


@pytest.fixture(scope="module")
def lake(sf001):
    return sf001


def test_merge_keeps_one_row_per_key_and_is_idempotent(spark, lake):
    base = read_table(spark, lake, "observations")
    updates = read_table(spark, lake, "obs_updates")
    merged = upkeep.merge_delta(base, updates).cache()
    assert merged.count() == key_count(base.select(*OBS_COLUMNS).unionByName(updates.select(*OBS_COLUMNS)))
    again = upkeep.merge_delta(merged, updates)
    assert rows_of(again) == rows_of(merged)


def test_latest_delivery_wins(spark):
    schema = ", ".join(f"{c} {t}" for c, t in upkeep.OBSERVATION_COLUMNS)
    base_row = ("CHIRPS", "M", None, "c", 0.0, 0.0, 0.0, "index", "SPI", "SAT_RAW", 1, 1.0, None, 0, None, None)
    base = spark.createDataFrame([base_row, base_row[:10] + (3,) + base_row[11:]], schema)
    upd = spark.createDataFrame([(1,) + base_row[:11] + (5.0,) + base_row[12:], (2,) + base_row[:11] + (7.0,) + base_row[12:]],
                                "delivery int, " + schema)
    merged = upkeep.merge_delta(base, upd.withColumn("received_at", F.current_timestamp())).collect()
    assert sorted((r.scale, r.value) for r in merged) == [(1, 7.0), (3, 1.0)]


def test_tiered_update_equals_one_pass_fold(spark, lake):
    updates = read_table(spark, lake, "obs_updates")
    tier_root = tempfile.mkdtemp(prefix="tier-")
    path = upkeep.apply_deliveries(spark, updates, os.path.join(tier_root, "t"))
    assert rows_of(spark.read.parquet(path)) == rows_of(upkeep.folded_updates(updates))


def test_compaction_leaves_current_reads_unchanged(spark, lake):
    base = read_table(spark, lake, "observations")
    tier = upkeep.folded_updates(read_table(spark, lake, "obs_updates"))
    root = tempfile.mkdtemp(prefix="compact-")
    base_path, tier_path = upkeep.write_compacted(spark, upkeep.compact(base, tier), root + "/base", root + "/upd")
    new_base = spark.read.parquet(base_path)
    assert spark.read.parquet(tier_path).count() == 0
    resolved_before = upkeep.upsert(None, upkeep.current_view(base, tier).withColumn("_priority", F.lit(0)))
    assert rows_of(new_base) == rows_of(resolved_before)


def test_ingest_rejects_missing_contract_columns(spark, lake):
    raw = read_table(spark, lake, "observations").drop("var")
    with pytest.raises(SchemaError):
        upkeep.clean_observations(raw)


def test_ingest_normalises_observations(spark, lake):
    clean = upkeep.clean_observations(read_table(spark, lake, "observations"))
    assert clean.where(F.col("var").isin("prec", "PRECIP", "precipitation ")).count() == 0
    assert clean.where(F.isnan("value")).count() == 0
    assert {r[0] for r in clean.select("freq").distinct().collect()} <= {"D", "M"}


def test_stream_equals_batch_and_survives_restart_and_replay(spark, lake):
    updates = read_table(spark, lake, "obs_updates")
    root = tempfile.mkdtemp(prefix="stream-")
    deliveries = sorted(r[0] for r in updates.select("delivery").distinct().collect())
    for d in deliveries[:2]:
        updates.where(F.col("delivery") == d).coalesce(1).write.parquet(f"{root}/inbox/d{d}")
    stream_deltas(spark, f"{root}/inbox", f"{root}/tier", f"{root}/ckpt")
    for d in deliveries[2:]:
        updates.where(F.col("delivery") == d).coalesce(1).write.parquet(f"{root}/inbox/d{d}")
    updates.where(F.col("delivery") == deliveries[0]).coalesce(1).write.parquet(f"{root}/inbox/d{deliveries[0]}-again")
    path = stream_deltas(spark, f"{root}/inbox", f"{root}/tier", f"{root}/ckpt")
    assert rows_of(spark.read.parquet(path)) == rows_of(upkeep.folded_updates(updates))


def test_station_stream_replay_changes_nothing(spark, lake):
    raw = read_table(spark, lake, "station_indices")
    root = tempfile.mkdtemp(prefix="stations-")
    raw.where(F.col("row_no") % 2 == 0).write.parquet(f"{root}/inbox/a")
    stream_station_files(spark, f"{root}/inbox", f"{root}/t", f"{root}/ckpt")
    raw.where(F.col("row_no") % 2 == 1).write.parquet(f"{root}/inbox/b")
    raw.where(F.col("row_no") % 2 == 0).write.parquet(f"{root}/inbox/a-again")
    path = stream_station_files(spark, f"{root}/inbox", f"{root}/t", f"{root}/ckpt")
    got = normalized([tuple(r) for r in spark.read.parquet(path).collect()])
    assert got == normalized([tuple(r) for r in upkeep.clean_station_indices(raw).collect()])


def test_merge_into_a_unique_snapshot_skips_untouched_keys_with_the_same_result(spark, lake):
    base = read_table(spark, lake, "observations")
    updates = read_table(spark, lake, "obs_updates")
    snapshot = upkeep.merge_delta(base, updates.where(F.col("delivery") <= 3)).cache()
    later = updates.where(F.col("delivery") > 3)
    full = upkeep.merge_delta(snapshot, later)
    fast = upkeep.merge_delta(snapshot, later, base_unique=True)
    assert rows_of(fast) == rows_of(full)


def test_compacting_a_unique_base_skips_untouched_keys_with_the_same_result(spark, lake):
    base = read_table(spark, lake, "observations")
    updates = read_table(spark, lake, "obs_updates")
    first = upkeep.compact(base, upkeep.folded_updates(updates.where(F.col("delivery") <= 2))).cache()
    tier = upkeep.folded_updates(updates.where(F.col("delivery") > 2))
    assert rows_of(upkeep.compact(first, tier, base_unique=True)) == rows_of(upkeep.compact(first, tier))


def test_explicit_short_keys_collapse_scales(spark):
    schema = ", ".join(f"{c} {t}" for c, t in upkeep.OBSERVATION_COLUMNS)
    row = ("CHIRPS", "M", None, "c", 0.0, 0.0, 0.0, "index", "SPI", "SAT_RAW", 1, 1.0, None, 0, None, None)
    base = spark.createDataFrame([row, row[:10] + (3,) + row[11:]], schema)
    delta = spark.createDataFrame([(1, None) + row[:11] + (5.0,) + row[12:]], "delivery int, received_at timestamp, " + schema)
    assert upkeep.merge_delta(base, delta).count() == 2
    assert upkeep.merge_delta(base, delta, keys=("date", "cell_id", "var")).count() == 1


def test_generic_upsert_chooses_keys_or_appends(spark):
    a = spark.createDataFrame([(1, "x", 1.0), (2, "y", 2.0)], "issued_at int, cell_id string, value double")
    b = spark.createDataFrame([(1, "x", 9.0)], "issued_at int, cell_id string, value double")
    assert upkeep.choose_keys(a, b) is None
    assert upkeep.upsert_tables(a, b).count() == 3
    fa = a.withColumn("var", F.lit("SPI")).withColumn("scale", F.lit(3)).withColumn("horizon", F.lit(1))
    fb = b.withColumn("var", F.lit("SPI")).withColumn("scale", F.lit(3)).withColumn("horizon", F.lit(1))
    got = sorted((r.cell_id, r.value) for r in upkeep.upsert_tables(fa, fb).collect())
    assert got == [("x", 9.0), ("y", 2.0)]
    assert upkeep.upsert_tables(None, fb.unionByName(fb)).count() == 1


KEY_VALUE = ["date", "cell_id", "var", "source", "scale", "freq", "value"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [
    ("merge_monthly_delta", "MERGED_KEY_VALUES_SQL"),
    ("apply_delta_tier", "TIER_KEY_VALUES_SQL"),
    ("compact_tiers", "MERGED_KEY_VALUES_SQL"),
    ("read_current_observations", "CURRENT_KEY_VALUES_SQL"),
])
def test_upkeep_keys_and_winning_values_match_sql(spark, data_root, folder, query, sql):
    import os

    from oracle import assert_same
    lake = os.path.join(data_root, folder)
    df = getattr(upkeep, query)(spark, lake).select(*KEY_VALUE).withColumn("value", F.col("value").cast("double"))
    assert_same(df, getattr(upkeep, sql), lake)
