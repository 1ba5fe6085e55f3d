"""Distributions, SPI, corrections, neighbours, droughts in space and releases, against plain loops over small made-up rows."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta
from statistics import NormalDist

import numpy as np
import pytest

from dryspell.functions import distributions
from dryspell.functions.distributions import gamma_cdf
from dryspell.operators.components import components
from dryspell.operators.gridjoin import pairs_within
from dryspell.plans import corrections, episodes, rainfall, releases
from dryspell.sources.contracts import OBSERVATION_COLUMNS, SchemaError
from dryspell.sources.storage import list_versions

SCHEMA = ", ".join(f"{name} {kind}" for name, kind in OBSERVATION_COLUMNS)


def row(cell, when, value, var="precip", source="SAT_RAW", freq="M", scale=None, lat=None, lon=None, trust=None):
    return ("CHIRPS", freq, when, cell, lon, lat, None, None, var, source, scale, value, trust, None, None, None)


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA.replace("date timestamp", "date date")).selectExpr(
        *[f"cast({name} as {kind}) {name}" for name, kind in OBSERVATION_COLUMNS])


def test_gamma_shares_equal_closed_forms(monkeypatch):
    x = np.array([1e-6, 0.1, 0.9, 1.0, 3.0, 20.0, 900.0])
    assert gamma_cdf(np.full(7, 1.0), x) == pytest.approx(1 - np.exp(-x), abs=1e-14)
    assert gamma_cdf(np.full(7, 0.5), x) == pytest.approx([math.erf(math.sqrt(v)) for v in x], abs=1e-14)
    assert gamma_cdf(np.full(7, 3.0), x) == pytest.approx(1 - np.exp(-x) * (1 + x + x * x / 2), abs=1e-14)
    # Both ways of computing it agree where one takes over.
    wide, near = np.full(3, 10000.0), np.array([9800.0, 10000.0, 10200.0])
    exact = gamma_cdf(wide, near)
    monkeypatch.setattr(distributions, "_NEARLY_NORMAL", 9999.0)
    assert gamma_cdf(wide, near) == pytest.approx(exact, abs=1e-6)
    assert (gamma_cdf(wide, near) != exact).any()


def test_spi_equals_a_plain_loop(spark):
    rng = random.Random(5)
    rain = {(c, y, m): round(max(0.0, rng.gauss(20, 30)), 1) for c in "ab" for y in range(1988, 2024) for m in range(1, 13) if rng.random() > 0.03}
    rain |= {("flat", y, 1): 7.0 for y in range(1991, 2000)}
    got = {(r.cell_id, r.scale, r.month): r for r in rainfall.standardized_precipitation(
        table(spark, [row(c, date(y, m, 1), v) for (c, y, m), v in rain.items()]), scales=(1, 3)).collect()}
    totals = {}
    for (c, y, m) in rain:
        for scale in (1, 3):
            keys = [(c, *divmod(y * 12 + m - 1 - i, 12)) for i in range(scale)]
            if all((c, y, m + 1) in rain for c, y, m in keys):
                totals[c, scale, date(y, m, 1)] = sum(np.float32(rain[c, y, m + 1]).item() for c, y, m in keys)
    assert got.keys() == totals.keys()
    for (c, scale, month), total in totals.items():
        past = [t for (d, s, k), t in totals.items() if (d, s, k.month) == (c, scale, month.month) and 1991 <= k.year <= 2020]
        wet = [t for t in past if t > 0]
        r = got[c, scale, month]
        assert r.total == pytest.approx(total, abs=6e-4)
        if len(set(wet)) < 2:
            assert r.spi is None
            continue
        a = math.log(sum(wet) / len(wet)) - sum(map(math.log, wet)) / len(wet)
        shape = (1 + math.sqrt(1 + 4 * a / 3)) / (4 * a)
        q, x = 1 - len(wet) / len(past), total * shape / (sum(wet) / len(wet))
        # The density's integral in steps that are short near 0, where it may be steep.
        v = (np.arange(2000) + 0.5) / 2000
        t = x * v ** 4
        share = (t ** (shape - 1) * np.exp(-t) * 4 * x * v ** 3).mean() / math.gamma(shape) if total > 0 else 0
        p = min(max(q + (1 - q) * share, 1e-9), 1 - 1e-9)
        assert r.spi == pytest.approx(min(max(NormalDist().inv_cdf(p), -3.09), 3.09), abs=2e-3)


def test_correction_equals_numpy(spark):
    rng = random.Random(8)
    days = [(c, date(2001, 1, 1) + timedelta(i), rng.choice([0.0, 0.3, round(rng.expovariate(0.1), 1)]),
             rng.choice([None, 0.0, round(rng.expovariate(0.2), 1)])) for c in "ab" for i in range(900)]
    days += [("dry", date(2001, 1, i), 4.0 * (i > 2), 0.0 if i < 3 else None) for i in range(1, 6)] + [("alone", date(2001, 1, 1), 2.0, None)]
    days += [("never", date(2001, 1, i), 5.0, 0.0) for i in (1, 2)]
    frame = spark.createDataFrame(days, "cell_id string, date date, raw double, trusted double")
    got = {(r.cell_id, r.date): r for r in corrections.matched_rainfall(frame).collect()}
    assert len(got) == len(days)
    for cell, when, raw, _ in days:
        pairs = [(x, y) for c, d, x, y in days if c == cell and d.month == when.month and y is not None]
        r = got[cell, when]
        assert (r.raw_mm, r.pairs) == (raw, len(pairs))
        if not pairs or not any(x for x, _ in pairs):
            assert r.corrected_mm is None
            continue
        xs, ys = np.array(pairs).T
        s, all_s = (np.round(v * ys.mean() / xs.mean(), 6) for v in (raw, xs))
        threshold = round(float(np.quantile(all_s, (ys == 0).mean())), 6)
        if s <= 0 or s < threshold:
            assert r.corrected_mm == 0
            continue
        steps = np.linspace(0, 1, 11)
        curve = dict(zip(np.quantile(all_s[(all_s > 0) & (all_s >= threshold)], steps), np.quantile(ys[ys > 0], steps)))
        x, y = np.array(list(curve)), np.array(list(curve.values()))
        want = np.interp(s, x, y) if x[0] <= s <= x[-1] else max(0, s + (y[0] - x[0] if s < x[0] else y[-1] - x[-1]))
        assert r.corrected_mm == pytest.approx(want, abs=1e-6)


def test_only_sure_gauge_values_correct(spark):
    when = date(2001, 5, 1)
    rows = [row("a", when, 4.0, freq="d"), row("a", when, 8.0, source="OBS_IDW", freq="D", trust=0.95),
            row("a", when, 99.0, source="OBS_IDW", freq="D", trust=0.5), row("a", when, -1.0, freq="D"), row("b", when, 1.0, source="OBS_IDW", freq="D", trust=1.0)]
    got = corrections.corrected_satellite(table(spark, rows)).collect()
    assert [tuple(r) for r in got] == [("a", when, 4.0, 1, 8.0)]


def test_neighbours_across_the_date_line_and_the_pole(spark):
    rng = random.Random(3)
    places = [(i, rng.uniform(-1, 1), rng.choice([-180, 179]) + rng.random()) for i in range(60)]
    places += [(100 + i, 89.5 + rng.random() / 2, rng.uniform(-180, 180)) for i in range(20)] + [(200, None, 1.0)]

    def km(a, b):
        ay, ax, by, bx = map(math.radians, (*a, *b))
        return 2 * 6371 * math.asin(math.sqrt(math.sin((ay - by) / 2) ** 2 + math.cos(ay) * math.cos(by) * math.sin((ax - bx) / 2) ** 2))

    want = {(a[0], b[0]) for a in places[:-1] for b in places[:-1] if a[0] != b[0] and km(a[1:], b[1:]) <= 50}
    got = pairs_within(spark.createDataFrame(places, "id int, lat double, lon double"), 50).collect()
    assert len(got) == len(want) and {(r.id, r.other) for r in got} == want


def test_chains_of_links_are_one_component(spark):
    links = [(i, i + 1) for i in range(40)] + [(101, 100), (101, 102), (102, 101), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


def test_a_drought_moves_over_the_map(spark):
    # One drought goes east by a cell a month and ends in two cells; another one, two cells away, stays alone.
    def dry(x, y, month, value=-1.5):
        return row(f"{x}_{y}", date(2000 + month // 12, month % 12 + 1, 1), value, var="SPI", scale=3, lat=4.025 + 0.05 * y, lon=-74.025 + 0.05 * x)

    rows = [dry(0, 0, 10), dry(1, 1, 11), dry(2, 1, 12, -2.0), dry(2, 2, 12), dry(5, 1, 12), dry(3, 1, 13, -1.0), dry(4, 1, 10)]
    got = {r.first_cell: r for r in episodes.connected_droughts(table(spark, rows)).collect()}
    assert got.keys() == {"0_0", "5_1", "4_1"}
    r = got["0_0"]
    assert (r.start, r.end, r.last_cell, r.cells, r.cell_months) == (date(2000, 11, 1), date(2001, 1, 1), "2_1", 4, 4)
    assert (r.peak_month, r.peak_cells, r.lowest, r.mean) == (date(2001, 1, 1), 2, -2.0, pytest.approx(-1.625))


def test_releases_add_revise_and_remove(spark, tmp_path):
    def spi(cell, month, value):
        return row(cell, date(2001, month, 1), value, var="SPI", scale=3)

    obs = table(spark, [spi("a", 1, -2.0), spi("b", 1, 0.0), spi("a", 2, 1.0)])
    updates = [table(spark, rows).selectExpr(f"{n} delivery", "*") for n, rows in (
        (1, [spi("a", 1, -1.0), spi("a", 3, 0.5), spi("a", 3, 0.25)]), (2, [spi("a", 2, None), spi("b", 1, 0.0)]))]
    areas = spark.createDataFrame([(1, "a", 1.0), (1, "b", 1.0)], "zone_id int, cell_id string, area_m2 double")
    got = releases.releases(spark, obs, updates[0].union(updates[1]), areas, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in got) == [
        (1, 1, date(2001, 1, 1), "revised", -1.0, -0.5, 3, 3), (1, 1, date(2001, 3, 1), "added", None, 0.5, None, 3),
        (2, 1, date(2001, 2, 1), "removed", 1.0, None, 2, None)]
    versions = list_versions(spark, f"{tmp_path}/archive")
    assert [spark.read.parquet(path).count() for _, path, _ in versions] == [3, 4, 4]
    with pytest.raises(SchemaError):
        releases.cell_values(obs.withColumn("value", obs.cell_id))
