"""Layout detection: any observation file, long or wide, to the long observation layout."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dryspell.functions.values import finite

# Candidate date columns, in order of preference.
DATE_COLUMNS = ("date", "datetime", "fecha", "ds", "time")
# Column aliases (lower-case) of the long layout.
COORD_ALIASES = {"lat": ("lat", "latitude"), "lon": ("lon", "longitude")}
# Wide-layout value columns (lower-case alias -> variable name).
WIDE_VARIABLES = (
    ("precip", "precip"), ("prec", "precip"), ("precipitation", "precip"), ("tmean", "tmean"), ("t_mean", "tmean"),
    ("tmin", "tmin"), ("tmax", "tmax"), ("pet", "pet"), ("etp", "pet"), ("balance", "balance"), ("wb", "balance"),
    ("spi", "SPI"), ("spei", "SPEI"), ("rai", "RAI"), ("eddi", "EDDI"), ("pdsi", "PDSI"),
)


def is_long(df: DataFrame) -> bool:
    cols = {c.lower() for c in df.columns}
    return "value" in cols and ("var" in cols or "kind" in cols)


def to_observations(df: DataFrame) -> DataFrame:
    """Normalise a long or wide observation table to (date, cell_id, lat, lon, var, value, ...).

    The date column is the first of ``date``, ``datetime``, ``fecha``, ``ds``,
    ``time`` present (a long table keeps ``ds`` as its product column). Long
    when ``value`` and ``var`` (else ``kind``) exist; otherwise wide columns
    are unpivoted by alias, case-insensitively.
    """
    by_lower = {c.lower(): c for c in df.columns}
    long = is_long(df)
    date_candidates = [c for c in DATE_COLUMNS if not (long and c == "ds")]
    date_col = next((by_lower[c] for c in date_candidates if c in by_lower), None)
    if date_col is None:
        raise ValueError("no date column among " + ", ".join(DATE_COLUMNS))
    out = df
    for std, aliases in COORD_ALIASES.items():
        src = next((by_lower[a] for a in aliases if a in by_lower), None)
        if src is not None and src != std:
            out = out.withColumnRenamed(src, std)
    if date_col != "date":
        out = out.withColumnRenamed(date_col, "date")
    if long:
        if "var" not in by_lower:
            out = out.withColumnRenamed(by_lower["kind"], "var")
        return out.withColumn("value", finite("value"))
    values = []
    for alias, name in WIDE_VARIABLES:
        if alias in by_lower and name not in [n for _, n in values]:
            values.append((by_lower[alias], name))
    keep = [c for c in ("date", "cell_id", "lat", "lon", "freq") if c in {x.lower() for x in out.columns}]
    base = out.select(*keep, *[finite(src).alias(name) for src, name in values])
    return base.unpivot(keep, [n for _, n in values], "var", "value")
