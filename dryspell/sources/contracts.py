"""Schema contracts of the lake's tables and the gate that checks a load against them.

A contract names every column and its type family. Loads are checked before
anything is written: a missing column fails the job, extra columns are
reported and dropped, and a type from another family is reported as a
mismatch. Integer and floating types are one numeric family; dates and
timestamps are one temporal family.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger("dryspell")

# Observation table, long layout: column and Spark type.
OBSERVATION_COLUMNS = (
    ("ds", "string"),
    ("freq", "string"),
    ("date", "timestamp"),
    ("cell_id", "string"),
    ("lon", "double"),
    ("lat", "double"),
    ("elevation", "double"),
    ("kind", "string"),
    ("var", "string"),
    ("source", "string"),
    ("scale", "int"),
    ("value", "float"),
    ("conf_interp", "double"),
    ("conf_flag", "int"),
    ("n_used", "int"),
    ("neff", "double"),
)
OBSERVATION_KEY = ("date", "cell_id", "var", "source", "scale", "freq")

# Station index export, as delivered.
STATION_INDEX_COLUMNS = (
    ("row_no", "bigint"),
    ("codigo", "string"),
    ("latitud", "double"),
    ("longitud", "double"),
    ("indice", "string"),
    ("escala", "int"),
    ("umbral", "float"),
    ("fecha_inicial", "timestamp"),
    ("fecha_final", "timestamp"),
    ("duracion", "int"),
    ("valor", "float"),
)

# Forecast issue table: the model's columns plus the issue date.
FORECAST_COLUMNS = (
    ("issued_at", "date"),
    ("ds", "int"),
    ("freq", "string"),
    ("date", "timestamp"),
    ("cell_id", "string"),
    ("lon", "double"),
    ("lat", "double"),
    ("var", "string"),
    ("scale", "int"),
    ("value", "float"),
    ("conf_interp", "int"),
    ("conf_flag", "int"),
    ("n_used", "int"),
    ("neff", "int"),
    ("q1", "float"),
    ("q3", "float"),
    ("iqr_min", "float"),
    ("iqr_max", "float"),
    ("horizon", "int"),
)
FORECAST_KEY = ("issued_at", "cell_id", "var", "scale", "horizon")


class SchemaError(ValueError):
    """A load is missing contract columns."""


def type_family(dt: T.DataType) -> str:
    if isinstance(dt, T.StringType):
        return "string"
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)):
        return "numeric"
    if isinstance(dt, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "temporal"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    if isinstance(dt, T.BinaryType):
        return "binary"
    return dt.simpleString()


def _family_of_name(name: str) -> str:
    return type_family(T._parse_datatype_string(name))


@dataclass
class ContractReport:
    """Outcome of checking a DataFrame's schema against a contract."""

    name: str
    missing: list = field(default_factory=list)
    extra: list = field(default_factory=list)
    mismatched: list = field(default_factory=list)

    @property
    def ok(self) -> bool:
        return not self.missing


def check_contract(df: DataFrame, columns, name: str = "table", strict: bool = True) -> ContractReport:
    """Compare ``df.schema`` with a contract; raise :class:`SchemaError` on missing columns when strict."""
    have = {f.name: f.dataType for f in df.schema.fields}
    want = dict(columns)
    report = ContractReport(name)
    report.missing = [c for c in want if c not in have]
    report.extra = [c for c in have if c not in want]
    for c, t in want.items():
        if c in have and type_family(have[c]) != _family_of_name(t):
            report.mismatched.append((c, have[c].simpleString(), t))
    if report.extra:
        log.warning("%s: extra columns dropped: %s", name, ", ".join(report.extra))
    if report.mismatched:
        log.warning("%s: type families differ: %s", name, report.mismatched)
    if report.missing and strict:
        raise SchemaError(f"{name}: missing contract columns: {', '.join(report.missing)}")
    return report


def conform(df: DataFrame, columns) -> DataFrame:
    """Select the contract's columns in order, cast to the contract's types (``try_cast``)."""
    return df.select(*[F.col(c).try_cast(t).alias(c) for c, t in columns])
