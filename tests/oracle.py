"""Compare a query's Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import duckdb

TABLES = (
    "observations", "obs_updates", "obs_wide", "forecasts", "station_indices", "stations", "zones", "cells",
    "zone_weights", "dashboard_points", "station_zones",
)


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_rows(sql: str, lake_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(lake_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        f = float(v)
        if math.isnan(f):
            return ("n", "nan")
        return ("n", round(f, 6) if abs(f) < 1e6 else float(f"{f:.9g}"))
    if hasattr(v, "__float__") and not isinstance(v, str):
        return _norm(float(v))
    if isinstance(v, dict):
        return ("l", tuple(_norm(x) for x in v.values()))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", v)


def normalized(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _close(a, b) -> bool:
    """Whether two normalised rows differ only in the last digit of rounded numbers."""
    return len(a) == len(b) and all(x == y or x[0] == y[0] == "n" and "nan" not in (x[1], y[1]) and abs(x[1] - y[1]) < 1.5e-6
                                    for x, y in zip(a, b))


def assert_same(df, sql: str, lake_dir: str):
    cols, expected = duck_rows(sql, lake_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = normalized([tuple(r) for r in df.collect()])
    exp = normalized(expected)
    if got != exp and not (len(got) == len(exp) and all(map(_close, got, exp))):
        gs, es = set(got), set(exp)
        raise AssertionError(
            f"{len(got)} rows vs {len(exp)} expected; only in Spark: {sorted(gs - es, key=repr)[:3]}; "
            f"only in SQL: {sorted(es - gs, key=repr)[:3]}"
        )
