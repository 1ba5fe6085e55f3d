"""Hand-computed cases for the semantics that are easy to get wrong."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from dryspell.functions.classes import EDDI_SCALE, PDSI_SCALE, SPI_SCALE
from dryspell.functions.colors import diverging_color, ramp_color
from dryspell.operators import select
from dryspell.operators.asof import used_dates
from dryspell.operators.downsample import lttb, lttb_indices
from dryspell.operators.windows import rolling_total
from dryspell.plans.forecast import aligned_forecast, target_month
from dryspell.plans.dashboard import clusters

NAN, INF = float("nan"), float("inf")


def test_spi_bins_are_closed_below(spark):
    vals = [-2.01, -2.0, -1.5, -1.0, 1.0, 1.5, 2.0, NAN, None, INF]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(SPI_SCALE.severity("v")).collect()]
    assert got == [6, 5, 4, 3, 2, 1, 0, None, None, None]


def test_eddi_is_reversed_and_pdsi_has_its_own_edges(spark):
    df = spark.createDataFrame([(2.0,), (-2.0,)], "v double")
    assert [r[0] for r in df.select(EDDI_SCALE.severity("v")).collect()] == [6, 1]
    df = spark.createDataFrame([(-4.0,), (2.0,)], "v double")
    assert [r[0] for r in df.select(PDSI_SCALE.severity("v")).collect()] == [5, 2]


def test_nearest_date_falls_back_to_earlier_on_ties(spark):
    rows = spark.createDataFrame([(date(2020, 1, 1), True), (date(2020, 1, 5), True)], "date date, has_finite boolean")
    t = spark.createDataFrame([(date(2020, 1, 3),), (date(2020, 1, 5),)], "target_date date")
    got = {r.target_date: (r.used_date, r.fallback_used) for r in used_dates(t, rows).collect()}
    assert got[date(2020, 1, 3)] == (date(2020, 1, 1), True)
    assert got[date(2020, 1, 5)] == (date(2020, 1, 5), False)


def test_nearest_date_skips_dates_without_finite_values(spark):
    rows = spark.createDataFrame([(date(2020, 1, 2), False), (date(2020, 1, 9), True)], "date date, has_finite boolean")
    t = spark.createDataFrame([(date(2020, 1, 3),)], "target_date date")
    assert used_dates(t, rows).first().used_date == date(2020, 1, 9)


def test_rolling_total_spans_missing_months(spark):
    df = spark.createDataFrame(
        [("c", date(2020, 1, 1), 1.0), ("c", date(2020, 2, 1), 2.0), ("c", date(2020, 4, 1), 4.0)],
        "cell_id string, month date, value double",
    )
    rows = rolling_total(df, 3).collect()
    assert [(r.month, r.total) for r in rows] == [(date(2020, 4, 1), 7.0)]


def test_alignment_prefers_closest_horizon_ties_to_smaller(spark):
    schema = ("issued_at date, cell_id string, var string, scale int, horizon int, date timestamp, lon double, "
              "lat double, value float, q1 float, q3 float, iqr_min float, iqr_max float")
    from datetime import datetime
    rows = [
        (date(2024, 1, 1), "c", "SPI", 3, 2, datetime(2024, 4, 1), 0.0, 0.0, 2.0, None, None, None, None),
        (date(2024, 1, 1), "c", "SPI", 3, 4, datetime(2024, 4, 1), 0.0, 0.0, 4.0, None, None, None, None),
        (date(2024, 1, 1), "c", "SPI", 3, 3, datetime(2024, 5, 1), 0.0, 0.0, 3.0, None, None, None, None),
    ]
    got = aligned_forecast(spark.createDataFrame(rows, schema)).first()
    assert got.used_horizon == 2 and got.value == 2.0


def test_target_month_of_november_issue_at_horizon_three(spark):
    df = spark.createDataFrame([(date(1999, 11, 1), 3)], "issued_at date, h int")
    assert df.select(target_month("issued_at", F.col("h"))).first()[0] == date(2000, 2, 1)


def test_grid_cluster_nodes_round_half_to_even(spark):
    df = spark.createDataFrame([(0.25, 0.75, 1.0), (0.75, 0.25, 2.0)], "latitude double, longitude double, value double")
    got = sorted((r.node_lat, r.node_lon) for r in clusters(df, 0.5).collect())
    assert got == [(0, 2), (2, 0)]


def test_ramp_color_is_grey_for_constant_maps_and_ends_at_stops(spark):
    df = spark.createDataFrame([(0.0, 0.0, 1.0), (1.0, 0.0, 1.0), (0.5, 0.5, 0.5), (None, 0.0, 1.0)],
                               "v double, lo double, hi double")
    got = [r[0] for r in df.select(ramp_color("v", "lo", "hi")).collect()]
    assert got == ["#1e3a8a", "#dc2626", "#CCCCCC", "#CCCCCC"]


def test_diverging_color(spark):
    df = spark.createDataFrame([(-15.0, 15.0), (0.0, 15.0), (7.5, 15.0), (None, 15.0)], "a double, m double")
    got = [r[0] for r in df.select(diverging_color("a", "m")).collect()]
    assert got == ["#DC0000", "#C8C8C8", "#6E6EDC", "#CCCCCC"]


def _lttb_brute(x, y, t):
    """Straightforward loop version of LTTB used to check the vectorised one."""
    n = len(x)
    if t >= n or t < 3:
        return list(range(n))
    w = (n - 2) / (t - 2)
    out, a = [0], 0
    for i in range(t - 2):
        lo, hi = int(math.floor(i * w)) + 1, int(math.floor((i + 1) * w)) + 1
        if i == t - 3:
            hi = n - 1
            cx, cy = x[n - 1], y[n - 1]
        else:
            nlo, nhi = hi, int(math.floor((i + 2) * w)) + 1
            if i + 1 == t - 3:
                nhi = n - 1
            cx = sum(x[nlo:nhi]) / (nhi - nlo)
            cy = sum(y[nlo:nhi]) / (nhi - nlo)
        best, pick = -1.0, lo
        for j in range(lo, hi):
            area = abs((x[a] - cx) * (y[j] - y[a]) - (x[a] - x[j]) * (cy - y[a]))
            if area > best:
                best, pick = area, j
        out.append(pick)
        a = pick
    out.append(n - 1)
    return out


def test_lttb_small_case():
    x = np.arange(5, dtype=float)
    y = np.array([0.0, 1.0, 9.0, 1.0, 0.0])
    assert list(lttb_indices(x, y, 3)) == [0, 2, 4]


@pytest.mark.parametrize("n,t", [(50, 7), (101, 10), (1000, 37), (12, 11)])
def test_lttb_matches_brute_force(n, t):
    rng = np.random.default_rng(n)
    x = np.sort(rng.uniform(0, 1000, n))
    y = rng.normal(size=n)
    assert list(lttb_indices(x, y, t)) == _lttb_brute(list(x), list(y), t)


def test_lttb_per_group_on_spark(spark):
    rng = np.random.default_rng(3)
    rows = [("a", float(i), float(v)) for i, v in enumerate(rng.normal(size=200))] + [("b", 0.0, 1.0), ("b", 1.0, 2.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    out = lttb(df, "g", "x", "y", 20).collect()
    a = sorted(r.x for r in out if r.g == "a")
    ys = [v for _, _, v in rows[:200]]
    assert a == [float(i) for i in _lttb_brute([float(i) for i in range(200)], ys, 20)]
    assert sorted(r.x for r in out if r.g == "b") == [0.0, 1.0]


@pytest.mark.parametrize("bins", [2, 4096])
def test_exact_median_matches_numpy(spark, bins):
    from dryspell.operators.quantiles import exact_median
    rng = np.random.default_rng(bins)
    groups = {f"few{n}": rng.integers(0, 7, n).astype(float) for n in (1, 2, 3, 10, 1001)}
    groups |= {"wide": np.array([-1e308, -1e-300, 0.0, 3e-9, 5.0, 1e308]), "zeros": np.append(np.zeros(60), 1e9), "far": 1e15 + rng.integers(0, 9, 50),
               None: rng.normal(size=101), "even": np.array([1.0, 2.0, 1e6, 1e6 + 1])}
    df = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs] + [("few3", None), ("none", None)], "g string, v double")
    got = {r.g: (r.n, r["median"]) for r in exact_median(df, "g", "v", bins).collect()}
    assert got == {g: (len(vs), float(np.median(vs))) for g, vs in groups.items()}


def test_hull_corners():
    from dryspell.operators.downsample import hull_corners
    x = np.array([0.0, 1.0, 2.0, 1.0, 1.0, 1.0, 2.0])
    y = np.array([0.0, 0.0, 0.0, 1.0, 0.5, 0.0, 0.0])
    assert hull_corners(x, y).tolist() == [0, 2, 3]
    many = np.arange(1_000_000.0)
    assert hull_corners(many, np.zeros(len(many))).tolist() == [0, 999_999]
    assert len(hull_corners(many, np.where(many % 1000 < 990, 0.0, 7.5))) <= 5


def test_flat_series_leave_few_candidates(spark, monkeypatch):
    from dryspell.operators import downsample
    seen = spark.sparkContext.accumulator(0)
    pick = downsample._pick_candidates

    def counted(threshold):
        inner = pick(threshold)

        def run(pdf):
            seen.add(len(pdf))
            return inner(pdf)
        return run

    monkeypatch.setattr(downsample, "_pick_candidates", counted)
    ys = [0.0] * 9000 + [float(i % 5) for i in range(1000)] + [0.0] * 10_000
    df = spark.createDataFrame([("dry", float(i), y) for i, y in enumerate(ys)], "g string, x double, y double")
    got = sorted(r.x for r in downsample.lttb(df, "g", "x", "y", 50, chunk=3000).collect())
    assert got == [float(i) for i in _lttb_brute([float(i) for i in range(len(ys))], ys, 50)]
    assert seen.value <= 50 * 8


@pytest.mark.parametrize("n,t,chunk", [(300, 20, 1000), (1000, 50, 37), (500, 7, 50)])
def test_distributed_lttb_matches_single_pass(spark, n, t, chunk):
    rng = np.random.default_rng(n + t)
    xs = np.sort(rng.integers(0, n // 2, n)).astype(float)
    ys = np.round(rng.normal(size=n), 1)
    rows = [("a", float(a), float(b)) for a, b in zip(xs, ys)] + [("b", 1.0, 2.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    order = np.lexsort((ys, xs))
    keep = lttb_indices(xs[order], ys[order], t)
    want = sorted((float(xs[order][i]), float(ys[order][i])) for i in keep)
    out = lttb(df, "g", "x", "y", t, chunk=chunk).collect()
    assert sorted((r.x, r.y) for r in out if r.g == "a") == want
    assert sorted((r.x, r.y) for r in out if r.g == "b") == [(1.0, 2.0)]


def test_make_grid_centres_and_ids(spark):
    from dryspell.plans.grid import make_grid
    g = make_grid(spark, -74.1, 4.0, -74.0, 4.1, 0.05).collect()
    assert {r.cell_id for r in g} == {
        "-74.075000_4.025000", "-74.025000_4.025000", "-74.075000_4.075000", "-74.025000_4.075000"}
    assert min(r.min_lon for r in g) == pytest.approx(-74.1) and max(r.max_lon for r in g) == pytest.approx(-74.0)
    assert min(r.min_lat for r in g) == pytest.approx(4.0) and max(r.max_lat for r in g) == pytest.approx(4.1)
    # A side of two and a half cells takes three.
    assert make_grid(spark, 0.0, 0.0, 0.25, 0.1, 0.1).count() == 3


def test_select_frequency_prefers_request_then_single_then_daily(spark):
    from dryspell.operators.select import select_frequency
    rows = [("SPI", "M"), ("tmean", "D"), ("tmean", "M"), ("pet", "M"), ("precip", "D"), ("precip", "W")]
    df = spark.createDataFrame(rows, "var string, freq string")
    got = sorted(tuple(r) for r in select_frequency(df, "M").collect())
    assert got == [("SPI", "M"), ("pet", "M"), ("precip", "D"), ("tmean", "M")]


def test_select_cell_by_id_or_coordinates(spark):
    from dryspell.operators.select import select_cell
    df = spark.createDataFrame([("-74.075000_4.625000", -74.07501, 4.62499), ("x", 0.0, 0.0)],
                               "cell_id string, lon double, lat double")
    assert select_cell(df, "-74.075000_4.625000").count() == 1
    assert select_cell(df.drop("cell_id"), "-74.075000_4.625000").count() == 1


def test_layout_detection_unpivots_wide_tables(spark):
    from datetime import datetime
    from dryspell.sources.layout import to_observations
    wide = spark.createDataFrame([(datetime(2020, 1, 1), "c", 4.0, -74.0, 10.0, float("nan"))],
                                 "fecha timestamp, cell_id string, latitude double, longitude double, PREC double, t_mean double")
    got = {r.var: r.value for r in to_observations(wide).collect()}
    assert got == {"precip": 10.0, "tmean": None}
    long = spark.createDataFrame([("CHIRPS", datetime(2020, 1, 1), "SPI", 1.0)], "ds string, date timestamp, var string, value float")
    assert to_observations(long).columns == ["ds", "date", "var", "value"]


def test_nearest_date_per_group(spark):
    from dryspell.operators.asof import used_dates_by
    rows = spark.createDataFrame(
        [("a", date(2020, 1, 1), True), ("a", date(2020, 1, 9), True), ("b", date(2020, 1, 4), False), ("b", date(2020, 1, 6), True)],
        "g string, date date, has_finite boolean",
    )
    t = spark.createDataFrame([("a", date(2020, 1, 5)), ("b", date(2020, 1, 4)), ("b", date(2020, 1, 1)), ("c", date(2020, 1, 1))],
                              "g string, target_date date")
    got = {(r.g, r.target_date): r.used_date for r in used_dates_by(t, rows, "g").collect()}
    assert got == {("a", date(2020, 1, 5)): date(2020, 1, 1), ("b", date(2020, 1, 4)): date(2020, 1, 4),
                   ("b", date(2020, 1, 1)): date(2020, 1, 6), ("c", date(2020, 1, 1)): None}


def test_prefer_source_globally_and_per_group(spark):
    from dryspell.operators.select import prefer_source
    df = spark.createDataFrame([("a", "SAT_RAW"), ("a", "OBS_IDW"), ("b", "OBS_IDW"), (None, "OBS_IDW")],
                               "cell_id string, source string")
    assert sorted(r.source for r in prefer_source(df, "SAT_RAW").collect()) == ["SAT_RAW"]
    got = sorted((r.cell_id or "", r.source) for r in prefer_source(df, "SAT_RAW", by="cell_id").collect())
    assert got == [("", "OBS_IDW"), ("a", "SAT_RAW"), ("b", "OBS_IDW")]
    assert prefer_source(df.where("source = 'OBS_IDW'"), "SAT_RAW").count() == 3


STATION_RAW_SCHEMA = (
    "row_no bigint, codigo string, latitud double, longitud double, indice string, escala int, umbral float, "
    "fecha_inicial timestamp, fecha_final timestamp, duracion int, valor float"
)


def _obs_row(cell, when, value):
    from datetime import datetime
    return ("CHIRPS", "M", datetime(when.year, when.month, 1), cell, -74.0, 4.0, None, "variable", "precip",
            "SAT_RAW", 0, value, None, 0, None, None)


def test_anomaly_is_spi_times_climatology_std(spark):
    from datetime import datetime
    from dryspell.plans.forecast import forecast_anomalies
    from dryspell.sources.contracts import OBSERVATION_COLUMNS
    schema = ", ".join(f"{c} {t}" for c, t in OBSERVATION_COLUMNS)
    # Three Januaries whose 3-month totals (Nov + Dec + Jan) are 10, 20 and 30; cell b has one year only.
    rows = []
    for year, total in ((1992, 10.0), (1993, 20.0), (1994, 30.0)):
        for m, share in ((date(year - 1, 11, 1), 0.0), (date(year - 1, 12, 1), 0.0), (date(year, 1, 1), total)):
            rows.append(_obs_row("a", m, share))
    for m, v in ((date(1991, 11, 1), 1.0), (date(1991, 12, 1), 2.0), (date(1992, 1, 1), 3.0)):
        rows.append(_obs_row("b", m, v))
    obs = spark.createDataFrame(rows, schema)
    fc_schema = ("issued_at date, ds int, freq string, date timestamp, cell_id string, lon double, lat double, var string, "
                 "scale int, value float, conf_interp int, conf_flag int, n_used int, neff int, q1 float, q3 float, "
                 "iqr_min float, iqr_max float, horizon int")
    fc = spark.createDataFrame(
        [(date(2023, 10, 1), 202310, "M", datetime(2024, 1, 1), c, -74.0, 4.0, "SPI", 3, -1.5, None, None, None, None,
          None, None, None, None, 3) for c in ("a", "b")],
        fc_schema,
    )
    got = {r.cell_id: r for r in forecast_anomalies(fc, obs).collect()}
    a = got["a"]
    assert a.target_month == date(2024, 1, 1) and a.clim_years == 3
    assert a.clim_mean == pytest.approx(20.0) and a.clim_std == pytest.approx(10.0) and a.anomaly_mm == pytest.approx(-15.0)
    b = got["b"]
    assert b.clim_years == 1 and b.clim_std == 0.0 and b.anomaly_mm == 0.0


def test_periods_boxes_and_events(spark):
    rows = spark.sql("""SELECT * FROM VALUES (1, TIMESTAMP '2024-01-31 18:00:00', DATE '2024-02-10', 4.0, 0.0, 1.0),
        (2, TIMESTAMP '2024-02-01 00:00:00', DATE '2024-02-01', 5.0, 1.0, double('NaN')), (3, NULL, NULL, NULL, NULL, NULL) AS t(id, date, end_date, lat, lon, v)""")

    def ids(df):
        return [r.id for r in df.orderBy("id").collect()]

    assert ids(select.select_period(rows, start="2024-01-31", end="2024-01-31")) == [1]
    assert ids(select.select_period(rows, start="2024-02-01")) == [2]
    assert ids(select.select_period(rows)) == [1, 2, 3]
    with pytest.raises(ValueError):
        select.select_period(rows, start="2024-02-01", end="2024-01-31")
    assert ids(select.select_bbox(rows, min_lat=4.0, max_lon=0.0)) == [1]
    assert ids(select.select_events(rows, "2024-02-05", "2024-03-01")) == [1]
    assert [r.v for r in select.clean_values(rows, ["v"]).orderBy("id").collect()] == [1.0, None, None]
