"""Trends, lags, agreement, gauges per zone and the bulletin, on small made-up rows with results worked out by hand."""

from __future__ import annotations

import random
from datetime import date
from itertools import combinations
from statistics import median

import pytest

from dryspell.operators.trends import rank_trends

OBS = "ds string, freq string, date date, cell_id string, lat double, lon double, var string, scale int, source string, value double"
GAUGES = ("row_no long, codigo string, latitud double, longitud double, indice string, escala int, umbral float, fecha_inicial date, "
          "fecha_final date, duracion int, valor double")
A, B = "-74.100000_4.100000", "-74.200000_4.200000"


def day(text):
    return date.fromisoformat(text)


def row(cell, when, value, var="precip", source="SAT_RAW", freq="M", ds="CHIRPS", scale=None):
    return (ds, freq, day(when), cell, None, None, var, scale, source, value)


@pytest.fixture
def areas(spark):
    cells = spark.createDataFrame([(1, A, "CHIRPS"), (2, B, "CHIRPS"), (3, A, "IMERG")], "id long, cell_id string, source string")
    weights = spark.createDataFrame([(1, 1, 10.0), (1, 1, 5.0), (1, 2, 30.0), (1, 3, 2.0), (2, 2, float("inf"))],
                                    "zone_id int, cell_id_ref long, area_m2 double")
    zones = spark.createDataFrame([(1, "North", "cuenca"), (2, "South", "cuenca"), (3, "Town", "municipio")],
                                  "id int, nombre string, zone_type string")
    return cells, weights, zones


def test_trend_of_five_years(spark):
    # Pairs of 1, 3, 2, 3, 5 rise 8 times, fall once and are equal once.
    rows = [("x", 2000 + i, v) for i, v in enumerate([1.0, 3.0, 2.0, 3.0, 5.0])] + [("one", 2000, 4.0), ("flat", 1, 2.0), ("flat", 5, 2.0), ("flat", None, 9.0)]
    got = {r.k: r for r in rank_trends(spark.createDataFrame(rows, "k string, year int, v double"), "k", "year", "v").collect()}
    assert (got["x"].n, got["x"].s) == (5, 7)
    assert got["x"].z == pytest.approx(6 / ((5 * 4 * 15 - 2 * 1 * 9) / 18) ** 0.5)
    assert got["x"].slope == pytest.approx((2 / 3 + 1) / 2)
    assert (got["one"].z, got["one"].slope, got["flat"].z, got["flat"].slope) == (0.0, None, 0.0, 0.0)


def test_trends_equal_a_plain_loop(spark):
    rng = random.Random(2)
    series = {k: [(t, float(rng.randrange(6))) for t in rng.sample(range(40), rng.randint(2, 25))] for k in range(30)}
    rows = spark.createDataFrame([(k, t, v) for k, points in series.items() for t, v in points], "k int, t int, v double")
    for r in rank_trends(rows, "k", "t", "v").collect():
        pairs = list(combinations(sorted(series[r.k]), 2))
        assert r.s == sum((b[1] > a[1]) - (b[1] < a[1]) for a, b in pairs)
        assert r.slope == pytest.approx(median((b[1] - a[1]) / (b[0] - a[0]) for a, b in pairs))


def test_a_cell_outside_all_zones_also_decides_the_source(spark, areas):
    """Only that cell has satellite values, so no other source is used and all zones stay empty."""
    from dryspell.plans.history import zonal_index_map
    rows = [row(A, "2020-01-01", -2.5, "SPI", scale=3, source="OTHER"), row("-70.000000_9.000000", "2020-01-01", 1.0, "SPI", scale=3)]
    for n, values in ((2, {None}), (1, {None, -2.5})):
        got = zonal_index_map(spark.createDataFrame(rows[:n], OBS), *areas, start="2020-01-01", end="2020-01-01").collect()
        assert {r.value for r in got} == values and len(got) == 3
