"""Yearly maps, zone maps and archives on small made-up rows with their expected results written out."""

from __future__ import annotations

from datetime import date

import pytest

from dryspell.plans import archives

OBS = "ds string, freq string, date date, cell_id string, lat double, lon double, var string, scale int, source string, value double"
A, B, C = "-74.100000_4.100000", "-74.200000_4.200000", "-74.300000_4.300000"


def row(cell, day, value, var="precip", source="SAT_RAW", freq="M", ds="CHIRPS", scale=None):
    return (ds, freq, date.fromisoformat(day), cell, None, None, var, scale, source, value)


@pytest.fixture
def areas(spark):
    cells = spark.createDataFrame([(1, A, "CHIRPS"), (2, B, "CHIRPS"), (3, C, "CHIRPS")], "id long, cell_id string, source string")
    weights = spark.createDataFrame(
        [(1, 1, 10.0), (1, 1, 5.0), (1, 2, 30.0), (2, 3, 7.0), (2, 1, None), (2, 2, float("nan")), (3, 1, 0.0)],
        "zone_id int, cell_id_ref long, area_m2 double")
    zones = spark.createDataFrame([(1, "North", "basin"), (2, "South", "basin"), (3, "Town", "city")],
                                  "id int, nombre string, zone_type string")
    return cells, weights, zones


def test_rainfall_against_its_own_history(spark):
    rows = [row(A, f"{year}-05-01", value) for year, value in ((2019, 10.0), (2020, 30.0), (2021, 40.0), (2022, 30.0))]
    got = {r.month.year: (r.normal_mm, r.normal_years, r.anomaly_mm, r.percent_of_normal, r.percentile)
           for r in archives.anomalies(spark.createDataFrame(rows, OBS)).collect()}
    assert got == {2019: (20.0, 2, -10.0, 50.0, 25.0), 2020: (20.0, 2, 10.0, 150.0, 75.0),
                   2021: (20.0, 2, 20.0, 200.0, 100.0), 2022: (20.0, 2, 10.0, 150.0, 75.0)}


def test_wide_and_long_tables_become_one(spark):
    long = spark.createDataFrame([row(A, "2019-01-01", 1.0, " PREC ", freq="monthly")], OBS).withColumnRenamed("ds", "product")
    wide = spark.createDataFrame([(date(2019, 1, 1), 4.5, -74.5, "d", 2.0, float("inf"), 7)],
                                 "fecha date, latitude double, longitude double, freq string, prec double, SPI double, delivery int")
    wide = wide.selectExpr("*", "CAST(NULL AS STRING) AS cell_id").drop("delivery")
    got = sorted(tuple(r) for r in archives.combined({"long": long.selectExpr("*", "1 AS delivery"), "wide": wide}).select(
        "origin", "var", "freq", "cell_id", "delivery", "value").collect())
    assert got == [("long", "precip", "M", A, 1, 1.0), ("wide", "SPI", "D", "-74.500000_4.500000", None, None),
                   ("wide", "precip", "D", "-74.500000_4.500000", None, 2.0)]
