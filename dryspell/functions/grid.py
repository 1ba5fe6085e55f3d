"""Grid-cell ids, product resolutions and Web-Mercator tiles as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from dryspell.functions.util import col_of

# Grid step of each gridded product, in degrees.
PRODUCT_RESOLUTION = {
    "CHIRPS": 0.05,
    "IMERG": 0.1,
    "ERA5_LAND": 0.1,
    "ERA5": 0.25,
}


def cell_id_of(lon, lat) -> Column:
    """Cell id from its centre: ``%.6f_%.6f`` of longitude, then latitude; NULL if either is NULL."""
    lo, la = col_of(lon), col_of(lat)
    return F.when(lo.isNotNull() & la.isNotNull(), F.format_string("%.6f_%.6f", lo, la))


def lon_of_id(cell_id) -> Column:
    """Longitude parsed from the text before the underscore; NULL unless the id is two numbers."""
    c = col_of(cell_id)
    parts = F.split(c, "_", -1)
    lon = F.element_at(parts, 1).try_cast("double")
    lat = F.element_at(parts, 2).try_cast("double")
    return F.when((F.size(parts) == 2) & lon.isNotNull() & lat.isNotNull(), lon)


def lat_of_id(cell_id) -> Column:
    """Latitude parsed from the text after the underscore; NULL unless the id is two numbers."""
    c = col_of(cell_id)
    parts = F.split(c, "_", -1)
    lon = F.element_at(parts, 1).try_cast("double")
    lat = F.element_at(parts, 2).try_cast("double")
    return F.when((F.size(parts) == 2) & lon.isNotNull() & lat.isNotNull(), lat)


def product_resolution(product) -> Column:
    """Grid step of a product name (NULL for unknown products)."""
    m = F.create_map(*[x for k, v in PRODUCT_RESOLUTION.items() for x in (F.lit(k), F.lit(v))])
    return m[col_of(product)]


def tile_x(lon, zoom: int) -> Column:
    """Web-Mercator tile column of a longitude."""
    n = float(2**zoom)
    return F.floor((col_of(lon) + F.lit(180.0)) / F.lit(360.0) * F.lit(n)).cast("int")


def tile_y(lat, zoom: int) -> Column:
    """Web-Mercator tile row of a latitude."""
    n = float(2**zoom)
    phi = F.radians(col_of(lat))
    merc = F.log(F.tan(phi) + F.lit(1.0) / F.cos(phi))
    return F.floor((F.lit(1.0) - merc / F.lit(math.pi)) / F.lit(2.0) * F.lit(n)).cast("int")


def tile_bounds(z: int, x: int, y: int) -> tuple[float, float, float, float]:
    """(west, south, east, north) in degrees of a Web-Mercator tile."""
    n = 2.0**z
    west = x / n * 360.0 - 180.0
    east = (x + 1) / n * 360.0 - 180.0
    north = math.degrees(math.atan(math.sinh(math.pi * (1 - 2 * y / n))))
    south = math.degrees(math.atan(math.sinh(math.pi * (1 - 2 * (y + 1) / n))))
    return west, south, east, north
