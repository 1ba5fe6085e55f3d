"""Streams with new checkpoints, and means, selections and listings with their expected results written out."""

from __future__ import annotations

from calendar import monthrange
from datetime import date, datetime

import pytest
from dryspell.operators.select import select_series
from dryspell.plans import upkeep
from dryspell.sources.storage import latest_version
from dryspell.streaming import deltas
from dryspell.streaming.stations import STATION_FILE_SCHEMA, stream_station_files

JUNE, JULY = datetime(2020, 6, 1), datetime(2020, 7, 1)


def observations(spark, rows):
    """Made-up monthly rainfall rows (delivery, product, month, cell, value) in the deliveries' layout."""
    full = [(d, None, ds, "M", m, c, 0.0, 0.0, None, "variable", "precip", "SAT_RAW", 0, v, None, 0, None, None) for d, ds, m, c, v in rows]
    return spark.createDataFrame(full, deltas.UPDATE_SCHEMA)


def test_a_new_checkpoint_loses_no_delivery(spark, tmp_path):
    for n in (1, 2):
        observations(spark, [(n, "CHIRPS", JUNE, f"c{n}", 1.0)]).write.parquet(f"{tmp_path}/inbox{n}/d")
        path = deltas.stream_deltas(spark, f"{tmp_path}/inbox{n}", f"{tmp_path}/tier", f"{tmp_path}/checkpoint{n}")
    assert {r.cell_id for r in spark.read.parquet(path).collect()} == {"c1", "c2"}


def test_each_delivery_becomes_one_version(spark, tmp_path):
    rows = [(n, "CHIRPS", JUNE, f"c{i}", float(n)) for n in (2, 1, 3) for i in range(8)]
    observations(spark, rows).repartition(6).write.parquet(f"{tmp_path}/inbox/d")
    path = deltas.stream_deltas(spark, f"{tmp_path}/inbox", f"{tmp_path}/tier", f"{tmp_path}/checkpoint")
    assert latest_version(spark, f"{tmp_path}/tier") == (3, path)
    assert {r.value for r in spark.read.parquet(path).collect()} == {3.0}


def test_a_new_checkpoint_loses_no_station_file(spark, tmp_path):
    for n in (1, 2):
        row = (n, f"s{n}", 1.0, 2.0, "SDI", 3, None, JUNE, None, None, 0.5)
        spark.createDataFrame([row], STATION_FILE_SCHEMA).write.parquet(f"{tmp_path}/inbox{n}/f")
        path = stream_station_files(spark, f"{tmp_path}/inbox{n}", f"{tmp_path}/table", f"{tmp_path}/checkpoint{n}")
    assert spark.read.parquet(path).count() == 2


def test_zone_means_with_repeated_base_rows_and_another_products_correction(spark, tmp_path):
    base = observations(spark, [
        (0, "CHIRPS", JUNE, "a", 10.0), (0, "CHIRPS", JUNE, "a", 30.0), (0, "CHIRPS", JUNE, "b", 6.0),
        (0, "CHIRPS", JULY, "a", 8.0), (0, "CHIRPS", JULY, "b", 4.0)]).drop("delivery", "received_at")
    cells = spark.createDataFrame([(1, "CHIRPS", "a", 0.0, 0.0), (2, "CHIRPS", "b", 0.0, 0.0)], "id long, source string, cell_id string, lon double, lat double")
    weights = spark.createDataFrame([(7, 1, 1.0), (7, 2, 3.0)], "zone_id int, cell_id_ref long, area_m2 double")

    def means(n, rows):
        observations(spark, rows).write.parquet(f"{tmp_path}/inbox{n}/d")
        path = deltas.stream_zone_means(spark, base, cells, weights, f"{tmp_path}/inbox{n}", f"{tmp_path}/out", f"{tmp_path}/checkpoint{n}")
        return {r.month.month: (r.value, r.cell_count) for r in spark.read.parquet(path).collect()}

    # June: of 10 and 30 the larger counts, (30 * 1 + 6 * 3) / 4. July: b becomes 12, (8 * 1 + 12 * 3) / 4.
    assert means(1, [(1, "CHIRPS", JULY, "b", 12.0)]) == {6: (pytest.approx(12.0), 2), 7: (pytest.approx(11.0), 2)}
    # IMERG's row has the key of CHIRPS' June row for b and replaces it, so that only a is left.
    assert means(2, [(2, "IMERG", JUNE, "b", 99.0)]) == {6: (pytest.approx(30.0), 1), 7: (pytest.approx(11.0), 2)}


def test_indices_need_their_exact_frequency(spark):
    rows = [("CHIRPS", "SPI", 3, f) for f in ("M", None, "MONTHLY", "D")] + [("CHIRPS", "precip", 0, f) for f in ("M", None, "MONTHLY", "D")]
    obs = spark.createDataFrame(rows, "ds string, var string, scale int, freq string")
    assert [r.freq for r in select_series(obs, "CHIRPS", "SPI", 3, "M").collect()] == ["M"]
    assert select_series(obs, "CHIRPS", "precip", None, "M").count() == 3


def test_one_long_series_is_written_by_several_tasks(spark, tmp_path):
    clean = spark.range(200_000).selectExpr("'CHIRPS' ds", "'precip' var", "concat('c', id % 1000) cell_id", "date_add(date'2000-01-01', int(id / 1000)) date", "rand(1) value")
    with_small_partitions = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        path = upkeep.write_clean_observations(clean, f"{tmp_path}/clean")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", with_small_partitions)
    assert len(spark.read.parquet(path).inputFiles()) > 4


def test_hundreds_of_months_are_found_in_one_filter(spark):
    days = spark.range(20_000).selectExpr("cast(date_add(date'1971-01-01', int(id)) as timestamp) day")
    months = [date(y, m, 1) for y in range(1975, 2021) for m in range(1, 13) if (y * 12 + m) % 5 and y != 1990]
    got = {r.day.date() for r in days.where(deltas.in_months("day", months)).collect()}
    assert {d.replace(day=1) for d in got} == set(months)
    assert len(got) == sum(monthrange(m.year, m.month)[1] for m in months)
