"""Shared DuckDB SQL fragments for the reference SQL that states what each query returns.

The reference SQL is written independently of the Spark code (plain SQL over
views named after the tables) and the tests compare the two.
"""

from __future__ import annotations


def fin(x: str) -> str:
    """The value as a double, NULL unless finite."""
    return f"(CASE WHEN isfinite(CAST({x} AS DOUBLE)) THEN CAST({x} AS DOUBLE) END)"


def day(x: str) -> str:
    """UTC calendar day of a stored instant."""
    return f"CAST(timezone('UTC', {x}) AS DATE)"


def month_of(x: str) -> str:
    return f"CAST(date_trunc('month', {day(x)}) AS DATE)"


MONTHLY = "(freq IS NULL OR upper(trim(freq)) IN ('M', 'MON', 'MONTH', 'MONTHLY'))"

NORM_VAR = (
    "(CASE WHEN upper(trim(var)) IN ('SPI', 'SPEI', 'RAI', 'EDDI', 'PDSI') THEN upper(trim(var)) "
    "WHEN lower(trim(var)) IN ('prec', 'precip', 'precipitation') THEN 'precip' ELSE lower(trim(var)) END)"
)

IS_PRECIP = "(lower(trim(var)) IN ('prec', 'precip', 'precipitation'))"


def spi_sev(v: str) -> str:
    return (
        f"(CASE WHEN {v} IS NULL THEN NULL WHEN {v} < -2 THEN 6 WHEN {v} < -1.5 THEN 5 WHEN {v} < -1 THEN 4 "
        f"WHEN {v} < 1 THEN 3 WHEN {v} < 1.5 THEN 2 WHEN {v} < 2 THEN 1 ELSE 0 END)"
    )


def pdsi_sev(v: str) -> str:
    return (
        f"(CASE WHEN {v} IS NULL THEN NULL WHEN {v} < -4 THEN 6 WHEN {v} < -3 THEN 5 WHEN {v} < -2 THEN 4 "
        f"WHEN {v} < 2 THEN 3 WHEN {v} < 3 THEN 2 WHEN {v} < 4 THEN 1 ELSE 0 END)"
    )


def eddi_sev(v: str) -> str:
    return (
        f"(CASE WHEN {v} IS NULL THEN NULL WHEN {v} >= 2 THEN 6 WHEN {v} >= 1.5 THEN 5 WHEN {v} >= 1 THEN 4 "
        f"WHEN {v} >= -1 THEN 3 WHEN {v} >= -1.5 THEN 2 WHEN {v} >= -2 THEN 1 ELSE 0 END)"
    )


def category(s: str) -> str:
    return (
        f"(CASE {s} WHEN 6 THEN 'Extremadamente Seco' WHEN 5 THEN 'Severamente Seco' "
        f"WHEN 4 THEN 'Moderadamente Seco' WHEN 3 THEN 'Normal' WHEN 2 THEN 'Moderadamente Húmedo' "
        f"WHEN 1 THEN 'Muy Húmedo' WHEN 0 THEN 'Extremadamente Húmedo' END)"
    )


def color(s: str) -> str:
    return (
        f"(CASE {s} WHEN 6 THEN '#FF0000' WHEN 5 THEN '#FFA500' WHEN 4 THEN '#FFFF00' WHEN 3 THEN '#00FF00' "
        f"WHEN 2 THEN '#00FFFF' WHEN 1 THEN '#0000FF' WHEN 0 THEN '#000080' END)"
    )


def month_targets(start: str, end_exclusive: str) -> str:
    return (
        f"(SELECT CAST(t AS DATE) AS target_date FROM range(DATE '{start}', DATE '{end_exclusive}', "
        f"INTERVAL 1 MONTH) r(t))"
    )


def used_date(target: str, any_dates: str, finite_dates: str) -> str:
    """The target if present among ``any_dates``, else the nearest of ``finite_dates`` (ties earlier)."""
    return (
        f"(CASE WHEN EXISTS (SELECT 1 FROM {any_dates} a WHERE a.d = {target}) THEN {target} "
        f"ELSE (SELECT f.d FROM {finite_dates} f ORDER BY abs(f.d - {target}), f.d LIMIT 1) END)"
    )


CHIRPS_WEIGHTS = (
    "(SELECT zw.zone_id, c.cell_id, max(zw.area_m2) AS area FROM zone_weights zw JOIN cells c "
    "ON zw.cell_id_ref = c.id WHERE c.source = 'CHIRPS' AND zw.area_m2 IS NOT NULL GROUP BY zw.zone_id, c.cell_id)"
)


def spi3_rows(extra: str = "") -> str:
    """CHIRPS SPI-3 monthly rows: cell, day, lat, lon, source, finite value."""
    return (
        f"(SELECT cell_id, {day('date')} AS d, lat, lon, source, {fin('value')} AS v FROM observations "
        f"WHERE ds = 'CHIRPS' AND upper(trim(var)) = 'SPI' AND scale = 3 AND freq = 'M' {extra})"
    )


def prefer_raw(rows: str) -> str:
    """Keep SAT_RAW rows if any row has that source, else every row."""
    return (
        f"(SELECT r.* FROM {rows} r WHERE r.source = 'SAT_RAW' OR NOT coalesce("
        f"(SELECT bool_or(x.source = 'SAT_RAW') FROM {rows} x), false))"
    )
