"""What monthly rainfall records yield: the drought index SPI, the water balance, complete records and an outlook."""

from __future__ import annotations

from math import pi

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dryspell.functions.distributions import standardized
from dryspell.functions.names import is_monthly, month_start, var_is
from dryspell.functions.sources import default_source_col
from dryspell.functions.values import finite
from dryspell.operators.gridjoin import pairs_within
from dryspell.plans import sqltext as sq
from dryspell.plans.forecast import CLIMATOLOGY_YEARS, monthly_precip
from dryspell.sources.tables import read_table


def _month_number(month: str) -> Column:
    """Months since year 0, so that neighbours differ by 1."""
    return F.year(month) * 12 + F.month(month)


def _total(value: str, months: int, series: list[str]) -> Column:
    """Sum of ``value`` over a row's month and those before it, to 3 decimals; null if one of them has no row.

    Rows have the month's number in ``at``, once per series and month.
    """
    window = Window.partitionBy(*series).orderBy("at").rangeBetween(1 - months, 0)
    return F.when(F.count(value).over(window) == months, F.round(F.sum(value).over(window), 3))


# ---------------------------------------------------------------- SPI


def standardized_precipitation(obs: DataFrame, scales: tuple[int, ...] = (1, 3, 6, 12), years=CLIMATOLOGY_YEARS, limit: float = 3.09) -> DataFrame:
    """The SPI of every product and cell: ds, cell_id, scale, month, total, spi.

    Rainfall totals over ``scale`` months are compared with those of the same
    calendar month in ``years``: a gamma distribution is fitted to the
    positive ones, and zeros keep their share. A month whose total lacks a
    month has no row. ``spi`` is null if the reference has no two different
    positive totals. Each product is read from its default source.
    """
    rows = obs.where(var_is("var", "precip") & is_monthly("freq") & F.col("cell_id").isNotNull()
                     & (F.col("source") == default_source_col("ds", F.lit("precip"))))
    months = rows.groupBy("ds", "cell_id", month_start("date").alias("month")).agg(F.avg(finite("value")).alias("value"))
    series = ["ds", "cell_id"]
    totals = months.where("value IS NOT NULL").withColumn("at", _month_number("month")).select(
        *series, "month", *[_total("value", s, series).alias(f"total_{s}") for s in scales])
    each = F.array(*[F.struct(F.lit(s).alias("scale"), F.col(f"total_{s}").alias("total")) for s in scales])
    totals = totals.select(*series, "month", F.explode(each).alias("t")).select(*series, "t.scale", "month", "t.total").where("total IS NOT NULL")
    # The totals lie together by series already, so the reference needs no further shuffle.
    alike = Window.partitionBy(*series, "scale", F.month("month"))
    past = F.when(F.year("month").between(*years), F.col("total"))
    rain = F.when(past > 0, past)
    out = totals.select(
        "*", F.avg((past <= 0).cast("double")).over(alike).alias("dry"), F.avg(rain).over(alike).alias("mean"),
        F.avg(F.ln(rain)).over(alike).alias("log_mean"), (F.min(rain).over(alike) < F.max(rain).over(alike)).alias("varies"))
    mean = F.when(F.col("varies"), F.col("mean"))
    return out.select(*series, "scale", "month", "total", standardized("total", "dry", mean, "log_mean", F.lit(limit)).alias("spi"))


def compute_spi(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The rainfall drought index SPI of every cell and product over 1, 3, 6 and 12 months."""
    return standardized_precipitation(read_table(spark, lake_dir, "observations"))


# ---------------------------------------------------------------- water balance


def _sunshine(month: str, latitude: str) -> Column:
    """Radiation above the atmosphere in the middle of a month, as mm of water evaporated a day."""
    angle = 2 * pi * F.dayofyear(F.date_add(month, 14)) / 365
    tilt, place = 0.409 * F.sin(angle - 1.39), F.radians(latitude)
    sunset = F.acos(-F.tan(place) * F.tan(tilt))
    return 15.335 * (1 + 0.033 * F.cos(angle)) * (
        sunset * F.sin(place) * F.sin(tilt) + F.cos(place) * F.cos(tilt) * F.sin(sunset))


def water_balance(obs: DataFrame) -> DataFrame:
    """Potential evapotranspiration by Hargreaves' formula, and what rainfall leaves of it, per product, cell and month.

    Months need both temperatures. ``pet_mm`` is null where the formula has no
    result: the maximum is below the minimum, the sun does not set or rise, or
    the cell has no latitude. Temperatures come from all sources, rainfall
    from the product's default source.
    """
    rain = var_is("var", "precip")
    rows = obs.where((rain | var_is("var", "tmin") | var_is("var", "tmax")) & is_monthly("freq") & F.col("cell_id").isNotNull())
    value, usual = finite("value"), F.col("source") == default_source_col("ds", F.lit("precip"))
    months = rows.groupBy("ds", "cell_id", month_start("date").alias("month")).agg(
        F.avg(F.when(var_is("var", "tmin"), value)).alias("low"), F.avg(F.when(var_is("var", "tmax"), value)).alias("high"),
        F.avg(F.when(rain & usual, value)).alias("precip_mm"), F.min(F.nanvl("lat", F.lit(None))).alias("lat"))
    months = months.withColumn("lat", F.min("lat").over(Window.partitionBy("ds", "cell_id"))).where("low IS NOT NULL AND high IS NOT NULL")
    pet = (0.0023 * _sunshine("month", "lat") * ((F.col("low") + F.col("high")) / 2 + 17.8)
           * F.sqrt(F.col("high") - F.col("low")) * F.dayofmonth(F.last_day("month")))
    return months.withColumn("pet_mm", finite(pet)).select(
        "ds", "cell_id", "month", "pet_mm", "precip_mm", (F.col("precip_mm") - F.col("pet_mm")).alias("balance_mm"))


def compute_water_balance(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Monthly evapotranspiration and water balance of every cell and product."""
    return water_balance(read_table(spark, lake_dir, "observations"))


# ---------------------------------------------------------------- complete records


def complete_rainfall(obs: DataFrame, product="CHIRPS", source="SAT_RAW", radius_km: float = 50.0) -> DataFrame:
    """Every cell's monthly rainfall without gaps: cell_id, month, filled, value, n_used, neff, conf_interp.

    Months run from the first to the last one in which any cell has a value. A
    missing value is the mean of the cells within ``radius_km`` that have one,
    weighted by inverse squared distance. ``neff`` says how many equally
    weighted neighbours would be as good, ``conf_interp`` how far to trust the
    value (0 to 1); without neighbours the value stays null.
    """
    rows = obs.where((F.col("ds") == product) & (F.col("source") == source) & var_is("var", "precip") & is_monthly("freq")
                     & F.col("cell_id").isNotNull())
    months = rows.groupBy("cell_id", month_start("date").alias("month")).agg(
        F.avg(finite("value")).alias("value"), *[F.min(F.nanvl(c, F.lit(None))).alias(c) for c in ("lat", "lon")])
    # One row per cell: the calendar bounds its months.
    cells = months.groupBy("cell_id").agg(
        F.min("lat").alias("lat"), F.min("lon").alias("lon"),
        F.map_from_entries(F.collect_list(F.when(F.col("value").isNotNull(), F.struct("month", "value")))).alias("known"))
    cells = cells.where("size(known) > 0 AND lat IS NOT NULL AND lon IS NOT NULL")
    span = cells.select(F.array_min(F.map_keys("known")).alias("a"), F.array_max(F.map_keys("known")).alias("b")).agg(
        F.struct(F.min("a").alias("first"), F.max("b").alias("last")))
    whole = cells.withColumn("span", span.scalar()).select("cell_id", "known", F.explode(
        F.sequence("span.first", "span.last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    whole = whole.select("cell_id", "month", F.try_element_at("known", "month").alias("value"))

    near = pairs_within(cells.select(F.col("cell_id").alias("id"), "lat", "lon"), radius_km).toDF("cell_id", "other", "km")
    near = near.withColumn("km", F.greatest("km", F.lit(1.0)))
    gaps = whole.where("value IS NULL").select("cell_id", "month").join(near, "cell_id")
    known = cells.select(F.col("cell_id").alias("other"), F.explode("known").alias("month", "value"))
    weight = 1 / (F.col("km") * F.col("km"))
    filled = gaps.join(known, ["other", "month"]).groupBy("cell_id", "month").agg(
        (F.sum(weight * F.col("value")) / F.sum(weight)).alias("estimate"), F.count("*").alias("n"),
        (F.sum(weight) * F.sum(weight) / F.sum(weight * weight)).alias("neff"), F.min("km").alias("nearest"))
    gap, n = F.col("value").isNull(), F.coalesce("n", F.lit(0))
    trust = F.coalesce(F.least(n / 4, F.lit(1.0)) * F.exp(-F.col("nearest") / 75), F.lit(0.0))
    return whole.join(filled, ["cell_id", "month"], "left").select(
        "cell_id", "month", gap.alias("filled"), F.coalesce("value", "estimate").alias("value"),
        F.when(gap, n).alias("n_used"), "neff", F.when(gap, trust).alias("conf_interp"))


def fill_rainfall_gaps(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every cell's monthly rainfall record, completed from neighbouring cells."""
    return complete_rainfall(read_table(spark, lake_dir, "observations"))


# ---------------------------------------------------------------- outlook


def outlook(obs: DataFrame, years=CLIMATOLOGY_YEARS, product="CHIRPS", source="SAT_RAW") -> DataFrame:
    """3-month rainfall of the next 12 months per cell, if the rain of any past year followed now.

    Each past month stands for one coming month in one scenario, so a cell's
    record is read once, in order. ``dry_mm`` is one standard deviation below
    the mean of the totals seen in ``years``, ``dry_percent`` the part of the
    scenarios that fall below it.
    """
    months = monthly_precip(obs, product, source)
    latest = monthly_precip(obs, product, source).agg(F.max("month")).scalar()
    rows = months.select("cell_id", "month", "value", latest.alias("latest")).withColumn("at", _month_number("month"))
    ago = _month_number("latest") - F.col("at")
    of_cell, in_order = Window.partitionBy("cell_id"), Window.partitionBy("cell_id").orderBy("at")
    last, before = (F.max(F.when(ago == n, F.col("value"))).over(of_cell) for n in (0, 1))
    previous = F.max("value").over(in_order.rangeBetween(-1, -1))
    horizon = (F.pmod(-ago - 1, F.lit(12)) + 1).cast("int")
    seen = _total("value", 3, ["cell_id"])
    # The first two horizons still hold months that are known.
    total = (F.when(horizon == 1, F.round(before + last + F.col("value"), 3))
             .when(horizon == 2, F.round(last + previous + F.col("value"), 3)).otherwise(seen))
    totals = rows.select("cell_id", "latest", horizon.alias("horizon"), total.alias("total"),
                         F.when(F.year("month").between(*years), seen).alias("normal"))
    quartiles = F.percentile("total", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    out = totals.groupBy("cell_id", "latest", "horizon").agg(
        F.collect_list("total").alias("all"), quartiles.alias("q"),
        F.when(F.count("normal") > 1, F.round(F.avg("normal") - F.stddev_samp("normal"), 3)).alias("dry_mm"))
    below = F.size(F.filter("all", lambda x: x < F.col("dry_mm")))
    return out.where("size(all) > 0").select(
        "cell_id", "horizon", F.add_months("latest", F.col("horizon")).alias("target_month"), F.size("all").cast("long").alias("scenarios"),
        F.col("q")[0].alias("low_mm"), F.col("q")[1].alias("median_mm"), F.col("q")[2].alias("high_mm"), "dry_mm",
        F.when(F.col("dry_mm").isNotNull(), 100.0 * below / F.size("all")).alias("dry_percent"))


def rainfall_outlook(spark: SparkSession, lake_dir: str) -> DataFrame:
    """What the next 12 months could bring to each cell, and how likely drought is."""
    return outlook(read_table(spark, lake_dir, "observations"))


# ---------------------------------------------------------------- reference SQL

COMPUTE_WATER_BALANCE_SQL = f"""
WITH r AS (SELECT ds, cell_id, {sq.month_of('date')} AS month, {sq.NORM_VAR} AS v, source, lat, {sq.fin('value')} AS x FROM observations
           WHERE {sq.NORM_VAR} IN ('tmin', 'tmax', 'precip') AND {sq.MONTHLY} AND cell_id IS NOT NULL),
m AS (SELECT ds, cell_id, month, avg(x) FILTER (v = 'tmin') AS lo, avg(x) FILTER (v = 'tmax') AS hi,
             avg(x) FILTER (v = 'precip' AND (ds, source) IN (('CHIRPS', 'SAT_RAW'), ('IMERG', 'SAT_LSCDF'), ('ERA5_LAND', 'OBS_INTERP'), ('ERA5', 'OBS_IDW'))) AS rain
      FROM r GROUP BY ALL HAVING lo IS NOT NULL AND hi IS NOT NULL),
p AS (SELECT ds, cell_id, radians(min(lat)) AS phi FROM r GROUP BY ALL),
a AS (SELECT *, 2 * pi() * dayofyear(month + 14) / 365 AS a FROM m JOIN p USING (ds, cell_id)),
d AS (SELECT *, 0.409 * sin(a - 1.39) AS delta FROM a),
w AS (SELECT *, acos(-tan(phi) * tan(delta)) AS omega FROM d),
e AS (SELECT *, CASE WHEN hi >= lo THEN 0.0023 * 15.335 * (1 + 0.033 * cos(a)) * (omega * sin(phi) * sin(delta) + cos(phi) * cos(delta) * sin(omega))
                * ((lo + hi) / 2 + 17.8) * sqrt(greatest(hi - lo, 0)) * day(last_day(month)) END AS pet FROM w)
SELECT ds, cell_id, month, pet AS pet_mm, rain AS precip_mm, rain - pet AS balance_mm FROM e
"""

_RAIN = f"""(SELECT cell_id, {sq.month_of('date')} AS month, avg({sq.fin('value')}) AS v, min(lat) AS lat, min(lon) AS lon FROM observations
  WHERE ds = 'CHIRPS' AND source = 'SAT_RAW' AND {sq.IS_PRECIP} AND {sq.MONTHLY} AND cell_id IS NOT NULL GROUP BY ALL)"""

FILL_RAINFALL_GAPS_SQL = f"""
WITH m AS {_RAIN},
c AS (SELECT cell_id, radians(min(lat)) AS y, radians(min(lon)) AS x FROM m GROUP BY ALL HAVING count(v) > 0 AND min(lat) IS NOT NULL AND min(lon) IS NOT NULL),
k AS (SELECT cell_id, month, v FROM m JOIN c USING (cell_id) WHERE v IS NOT NULL),
g AS (SELECT cell_id, CAST(t AS DATE) AS month FROM c, (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS t FROM k)),
n AS (SELECT a.cell_id, b.cell_id AS other,
             greatest(1, 2 * 6371 * asin(sqrt(sin((a.y - b.y) / 2) ** 2 + cos(a.y) * cos(b.y) * sin((a.x - b.x) / 2) ** 2))) AS d
      FROM c a JOIN c b ON a.cell_id <> b.cell_id),
e AS (SELECT g.cell_id, g.month, sum(k.v / d ** 2) / sum(1 / d ** 2) AS v, count(*) AS n, sum(1 / d ** 2) ** 2 / sum(1 / d ** 4) AS neff, min(d) AS d
      FROM g JOIN n ON n.cell_id = g.cell_id AND d <= 50 JOIN k ON k.cell_id = n.other AND k.month = g.month GROUP BY ALL)
SELECT cell_id, month, k.v IS NULL AS filled, coalesce(k.v, e.v) AS value, CASE WHEN k.v IS NULL THEN coalesce(n, 0) END AS n_used,
       CASE WHEN k.v IS NULL THEN neff END AS neff,
       CASE WHEN k.v IS NULL THEN coalesce(least(n / 4, 1) * exp(-d / 75), 0) END AS conf_interp
FROM g LEFT JOIN k USING (cell_id, month) LEFT JOIN e USING (cell_id, month)
"""

RAINFALL_OUTLOOK_SQL = f"""
WITH m AS (SELECT cell_id, month, v FROM {_RAIN} WHERE v IS NOT NULL),
l AS (SELECT max(month) AS latest FROM m),
k AS (SELECT CAST(k AS INT) AS k FROM range(1, 60) r(k)),
s AS (SELECT cell_id, k, month, v FROM m, k, l WHERE month > latest - INTERVAL 2 MONTH
      UNION ALL SELECT cell_id, k, CAST(month + to_months(12 * k) AS DATE), v FROM m, k, l
      WHERE month + to_months(12 * k) > latest AND month + to_months(12 * k) <= latest + INTERVAL 12 MONTH),
t AS (SELECT a.cell_id, a.month, round(a.v + b.v + c.v, 3) AS t FROM l, s a JOIN s b ON b.cell_id = a.cell_id AND b.k = a.k AND b.month = a.month - INTERVAL 1 MONTH
      JOIN s c ON c.cell_id = a.cell_id AND c.k = a.k AND c.month = a.month - INTERVAL 2 MONTH WHERE a.month > latest),
o AS (SELECT a.cell_id, month(a.month) AS cal, round(a.v + b.v + c.v, 3) AS t FROM m a JOIN m b ON b.cell_id = a.cell_id AND b.month = a.month - INTERVAL 1 MONTH
      JOIN m c ON c.cell_id = a.cell_id AND c.month = a.month - INTERVAL 2 MONTH WHERE year(a.month) BETWEEN 1991 AND 2020),
d AS (SELECT cell_id, cal, round(avg(t) - stddev_samp(t), 3) AS dry FROM o GROUP BY ALL HAVING count(*) > 1)
SELECT t.cell_id, CAST(date_diff('month', latest, t.month) AS INT) AS horizon, t.month AS target_month, count(*) AS scenarios, quantile_cont(t, 0.25) AS low_mm,
       quantile_cont(t, 0.5) AS median_mm, quantile_cont(t, 0.75) AS high_mm, dry AS dry_mm,
       CASE WHEN dry IS NOT NULL THEN 100.0 * count(*) FILTER (t < dry) / count(*) END AS dry_percent
FROM l, t LEFT JOIN d ON d.cell_id = t.cell_id AND cal = month(t.month) GROUP BY t.cell_id, t.month, latest, dry
"""
