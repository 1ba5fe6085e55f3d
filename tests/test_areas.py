"""Areas, rasters, period counts, revisions, zoom levels and nearest dates against plain loops and hand-made results."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from dryspell.operators.asof import nearest_in_series
from dryspell.plans import areas, dashboard, revisions
from dryspell.sources.places import curve_place, read_area, write_by_place

OBS = "ds string, freq string, date timestamp, cell_id string, lat double, lon double, var string, scale int, source string, value double"


def scanned_rows(df) -> int:
    """Rows that the table scan handed on when ``df`` was last collected."""
    leaf = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return leaf.metrics().apply("numOutputRows").value()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """A 40 by 40 grid with 150 days, in no order, and rows whose place is missing, unreadable or given by the id only."""
    grid = spark.range(40 * 40 * 150).selectExpr("id % 40 AS i", "id DIV 40 % 40 AS j", "id DIV 1600 AS d").select(
        F.lit("CHIRPS").alias("ds"), F.lit("D").alias("freq"), F.expr("timestamp'2020-01-01 06:00:00' + make_dt_interval(d)").alias("date"),
        F.format_string("%.6f_%.6f", -75 + F.col("i") / 20, 3 + F.col("j") / 20).alias("cell_id"), (3 + F.col("j") / 20).alias("lat"),
        (-75 + F.col("i") / 20).alias("lon"), F.lit("precip").alias("var"), F.lit(None).cast("int").alias("scale"), F.lit("SAT_RAW").alias("source"),
        F.col("d").cast("double").alias("value"))
    odd = [("X", None, datetime(2020, 3, 1), c, y, x, "precip", None, "S", 1.0) for c, y, x in
           [("-74.000000_4.000000", None, None), ("-74.000000_4.000000", 4.0, None), ("here", None, -74.0), (None, None, None),
            ("-74.000000_4.000000", float("nan"), -74.0), ("-74.0_4.0_1", None, None)]]
    obs = grid.orderBy(F.xxhash64("cell_id", "date")).unionByName(spark.createDataFrame(odd, OBS))
    folder = str(tmp_path_factory.mktemp("places") / "copy")
    write_by_place(obs, folder)
    return obs, folder


@pytest.mark.parametrize("box,days,most", [((4.0, 4.25, -74.0, -73.8), ("2020-01-10", "2020-03-01"), 0.25), ((4.0, 4.0, -74.0, -74.0), ("2000-01-01", "2030-01-01"), 0.2)])
def test_an_area_is_read_without_the_rest(spark, archive, box, days, most):
    obs, folder = archive
    found = read_area(spark, folder, *box, *days)
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = sorted(map(repr, found.select(*obs.columns).collect()))
        sample = found.select("value", "lat", "lon", "date")
        sample.collect()
        assert scanned_rows(sample) <= most * 240_000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    south, north, west, east = box
    plain = obs.where(F.col("ds") == "CHIRPS").where(F.col("lat").between(south, north) & F.col("lon").between(west, east)
                                                     & F.to_date("date").between(*days))
    extra = obs.where("ds = 'X' AND cell_id = '-74.000000_4.000000' AND (lat IS NULL OR lat = 4)").withColumn("lat", F.lit(4.0)).withColumn("lon", F.lit(-74.0))
    assert got == sorted(map(repr, plain.unionByName(extra).collect()))


def test_the_curve_takes_bits_in_turn(spark):
    rng = random.Random(3)
    rows = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(200)] + [(-180.0, -90.0), (180.0, 90.0), (999.0, -999.0)]
    for r in spark.createDataFrame(rows, "lon double, lat double").withColumn("at", curve_place(F.col("lon"), F.col("lat"))).collect():
        x, y = (min(max(int(share * 2**20 // 1), 0), 2**20 - 1) for share in ((r.lon + 180) / 360, (r.lat + 90) / 180))
        assert r["at"] == sum((x >> b & 1) << 2 * b | (y >> b & 1) << 2 * b + 1 for b in range(20))


def test_raster_keeps_empty_squares_and_months(spark):
    rows = [("CHIRPS", None, datetime(2020, m, 5), c, y, x, " Prec", None, "SAT_RAW", v) for m, c, y, x, v in
            [(1, "0.250000_0.250000", None, None, 4.0), (1, "0.250000_0.250000", None, None, 8.0), (3, None, 0.75, 0.25, 5.0), (4, "elsewhere", None, None, None)]]
    got = {(r.month.month, r.row, r.col): r.value for r in areas.rain_raster(spark.createDataFrame(rows, OBS), 0.0, 1.0, 0.0, 1.0, 0.5).collect()}
    assert got == {(m, i, j): None for m in (1, 2, 3, 4) for i in (0, 1) for j in (0, 1)} | {(1, 0, 0): 6.0, (3, 1, 0): 5.0}


def test_merged_summaries_count_cells_once(spark):
    rng = random.Random(4)
    rows = [("A", "M", datetime(y, 2, 1), f"c{rng.randrange(3000 if y % 2 else 40)}", None, None, "PREC ", None, "S", 1.0)
            for y in (2001, 2002, 2003, 2007) for _ in range(4000)]
    rows += [("A", "M", datetime(2005, 2, 1), "c1", None, None, "precip", None, "S", float("nan")), ("A", "M", datetime(2001, 2, 1), None, None, None, "precip", None, "S", 1.0)]
    years = defaultdict(list)
    for r in rows[:-2]:
        years[r[2].year].append(r[3])
    got = {(r.first_year, r.last_year): (r["rows"], r.cells) for r in areas.count_periods(areas.summarize_years(spark.createDataFrame(rows, OBS))).collect()}
    assert set(got) == {(a, b) for a in years for b in years if a <= b}
    for (a, b), (n, cells) in got.items():
        held = [c for y in years if a <= y <= b for c in years[y]]
        assert n == len(held) and cells == pytest.approx(len(set(held)), rel=0.05)


def test_chain_of_revisions(spark):
    def issue(month, horizon, value, q1=-1.0, q3=1.0, target=date(2020, 6, 15)):
        return date(2020, month, 1), "c", "SPI", 3, horizon, target, value, q1, q3
    rows = [issue(1, 5, 0.0), issue(1, 5, 1.0, None), issue(1, 6, 9.0), issue(2, 4, 1.0), issue(3, 3, -1.5, None), issue(4, 2, 0.0), issue(5, 1, None),
            issue(5, 2, 3.0, target=date(2020, 7, 1))]
    got = [tuple(r)[4:] for r in revisions.revisions(spark.createDataFrame(
        rows, "issued_at date, cell_id string, var string, scale int, horizon int, date date, value double, q1 double, q3 double")).orderBy("target_month", "issued_at").collect()]
    june, july = date(2020, 6, 1), date(2020, 7, 1)
    assert got == [
        (june, 5, 0.5, 1, None, None, None, None), (june, 4, 1.0, 2, date(2020, 1, 1), 0.5, 0.5, False), (june, 3, -1.5, 3, date(2020, 2, 1), 1.0, -2.5, True),
        (june, 2, 0.0, 4, date(2020, 3, 1), -1.5, 1.5, None), (june, 1, None, 5, date(2020, 4, 1), 0.0, None, None), (july, 2, 3.0, 1, None, None, None, None)]


def test_nearest_date_equals_a_loop(spark):
    rng, first = random.Random(6), date(2020, 1, 1)
    series = {k: sorted(rng.sample(range(300), rng.randint(1, 9))) for k in "abcde"}
    dated = [(k, first + timedelta(d), float(d)) for k, days in series.items() for d in days]
    rows = [(i, rng.choice([*"abcdef", None]), first + timedelta(rng.randrange(300))) for i in range(400)] + [(900, "a", None)]
    got = nearest_in_series(spark.createDataFrame(rows, "id int, k string, day date"), spark.createDataFrame(dated, "k string, at date, v double"), "k", "day", ["v"])
    assert got.columns == ["id", "k", "day", "nearest"]
    for r in got.collect():
        days = series.get(r.k) if r.day else None
        if days:
            at = (r.day - first).days
            assert r.nearest.v == min(days, key=lambda d: (abs(d - at), d))
        elif r.day:
            assert r.nearest is None
    assert got.count() == len(rows)


def test_each_zoom_level_equals_its_own_grouping(spark):
    rng = random.Random(7)
    rows = [(rng.uniform(-88, 88), rng.uniform(-180, 180), rng.choice([None, float("nan"), 1.0, 2.5])) for _ in range(500)] + [(4.6, -74.1, 3.0)] * 3
    rows += [(None, 1.0, 1.0), (float("nan"), 1.0, 1.0), (1.0, 180.0, 1.0)]
    levels = dashboard.zoom_levels(spark.createDataFrame(rows, "latitude double, longitude double, value double"), 2, 9).collect()
    by = {(r.zoom, r.tile_x, r.tile_y): r for r in levels}
    inside = [r for r in rows if r[0] is not None and -85 <= r[0] <= 85 and r[1] < 180]
    for zoom in range(2, 10):
        own = [r for r in levels if r.zoom == zoom]
        assert sum(r.points for r in own) == len(inside)
        assert sum(r["values"] for r in own) == sum(r[2] is not None and r[2] == r[2] for r in inside)
        for r in own if zoom < 9 else ():
            under = [by[k] for k in ((zoom + 1, 2 * r.tile_x + a, 2 * r.tile_y + b) for a in (0, 1) for b in (0, 1)) if k in by]
            assert r.points == sum(u.points for u in under)
            assert r["max"] == max((u["max"] for u in under if u["max"] is not None), default=None)
