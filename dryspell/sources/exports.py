"""Export sinks: CSV with a header, JSON lines keeping null fields, GeoJSON features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dryspell.functions.values import finite


def write_csv(df: DataFrame, path: str) -> str:
    """A CSV folder with a header line, UTF-8, dates as ``yyyy-MM-dd``; NULL is an empty field."""
    (
        df.write.mode("errorifexists").option("header", True).option("encoding", "UTF-8")
        .option("dateFormat", "yyyy-MM-dd").option("nullValue", "").option("emptyValue", "")
        .csv(path)
    )
    return path


def write_json_lines(df: DataFrame, path: str) -> str:
    """JSON lines with every field present: NULL (and non-finite numbers, cleaned first) as ``null``."""
    df.write.mode("errorifexists").option("ignoreNullFields", False).option("dateFormat", "yyyy-MM-dd").json(path)
    return path


def geojson_feature(lat: str, lon: str, properties) -> Column:
    """GeoJSON Point feature text: coordinates ``[lon, lat]``, properties with nulls kept.

    Timestamps become ISO-8601 text; floating properties are cleaned so NaN
    and Infinity appear as null.
    """
    props = []
    for name, dtype in properties:
        c = F.col(name)
        if dtype == "timestamp":
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ssXXX")
        elif dtype in ("double", "float"):
            c = finite(c)
        props.append(c.alias(name))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"), F.array(F.col(lon).cast("double"), F.col(lat).cast("double"))
                 .alias("coordinates")).alias("geometry"),
        F.struct(*props).alias("properties"),
    )
    return F.to_json(feature, {"ignoreNullFields": "false"})


def write_text_lines(df: DataFrame, col: str, path: str) -> str:
    """One line per row of a single text column."""
    df.select(col).write.mode("errorifexists").text(path)
    return path
