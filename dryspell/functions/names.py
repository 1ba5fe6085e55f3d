"""Normalisation of variable names, frequencies and dates.

Deliveries spell the same variable in several ways (``PRECIP``, ``prec``,
``precipitation `` with a trailing space ...) and label monthly series as
``M``, ``MONTHLY`` or NULL. These expressions give every spelling one name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dryspell.functions.util import col_of

# Gridded drought indices, written upper-case.
INDEX_VARS = ("SPI", "SPEI", "RAI", "EDDI", "PDSI")
# Station hydrological indices.
STATION_INDEX_VARS = ("SDI", "SRI", "MFI", "DDI", "HDI")
# Meteorological variables, written lower-case.
VARIABLES = ("precip", "tmean", "tmin", "tmax", "pet", "balance")
# Spellings that mean precipitation.
PRECIP_ALIASES = ("prec", "precip", "precipitation")
# Frequency labels that mean a monthly series (a NULL label does too).
MONTHLY_FREQS = ("M", "MON", "MONTH", "MONTHLY")


def normalize_var(c) -> Column:
    """Trimmed name; indices upper-case, other variables lower-case, precipitation aliases as ``precip``."""
    t = F.trim(col_of(c))
    return (
        F.when(F.upper(t).isin(*INDEX_VARS), F.upper(t))
        .when(F.lower(t).isin(*PRECIP_ALIASES), F.lit("precip"))
        .otherwise(F.lower(t))
    )


def var_is(c, name: str) -> Column:
    """Whether the variable, normalised, equals ``name`` (itself normalised the same way)."""
    n = name.strip()
    if n.upper() in INDEX_VARS or n.upper() in STATION_INDEX_VARS:
        return F.upper(F.trim(col_of(c))) == F.lit(n.upper())
    if n.lower() in PRECIP_ALIASES:
        return F.lower(F.trim(col_of(c))).isin(*PRECIP_ALIASES)
    return F.lower(F.trim(col_of(c))) == F.lit(n.lower())


def is_monthly(c) -> Column:
    """Monthly frequency: NULL, M, MON, MONTH or MONTHLY in any case and padding."""
    x = col_of(c)
    return x.isNull() | F.upper(F.trim(x)).isin(*MONTHLY_FREQS)


def is_daily(c) -> Column:
    """Daily frequency: D in any case and padding."""
    return F.coalesce(F.upper(F.trim(col_of(c))) == F.lit("D"), F.lit(False))


def normalize_freq(c) -> Column:
    """``D`` for daily, ``M`` for every monthly spelling, otherwise the trimmed upper-case label."""
    x = col_of(c)
    return F.when(is_monthly(x), F.lit("M")).otherwise(F.upper(F.trim(x)))


def freq_is(c, freq: str) -> Column:
    """Whether the stored frequency means ``freq`` (``M`` or ``D``)."""
    f = freq.strip().upper()
    if f in MONTHLY_FREQS:
        return is_monthly(c)
    return F.coalesce(F.upper(F.trim(col_of(c))) == F.lit(f), F.lit(False))


def month_start(c) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col_of(c)), "month")
