"""Class scales for drought indices and meteorological variables.

Every scale is a list of ascending bin edges with bins closed below
(``[lo, hi)``), compiled to plain column arithmetic so that it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from dryspell.functions.util import col_of
from dryspell.functions.values import finite

# Drought classes by severity, 6 (driest) to 0 (wettest): label and colour.
DROUGHT_CLASSES = (
    (6, "Extremadamente Seco", "#FF0000"),
    (5, "Severamente Seco", "#FFA500"),
    (4, "Moderadamente Seco", "#FFFF00"),
    (3, "Normal", "#00FF00"),
    (2, "Moderadamente Húmedo", "#00FFFF"),
    (1, "Muy Húmedo", "#0000FF"),
    (0, "Extremadamente Húmedo", "#000080"),
)

# Index bin edges, ascending. SPI-like scales (SPI, SPEI, RAI, SDI, SRI and any
# unknown index) share one set; PDSI has its own; EDDI uses the SPI edges with
# the direction reversed (a high EDDI is dry).
SPI_EDGES = (-2.0, -1.5, -1.0, 1.0, 1.5, 2.0)
PDSI_EDGES = (-4.0, -3.0, -2.0, 2.0, 3.0, 4.0)
EDDI_EDGES = SPI_EDGES

# Quintile-classified station indices: severity 1..5 from their own P20..P80.
QUINTILE_INDICES = ("MFI", "DDI", "HDI")

# Six-colour palette of the meteorological variables: class 0..5, label, colour.
VARIABLE_CLASSES = (
    (0, "Muy baja", "#084081"),
    (1, "Baja", "#2171B5"),
    (2, "Media-baja", "#6BAED6"),
    (3, "Media-alta", "#FEE090"),
    (4, "Alta", "#FC8D59"),
    (5, "Muy alta", "#D7191C"),
)

# Bin edges of the meteorological variables, ascending.
VARIABLE_EDGES = {
    "tmean": (10.0, 11.5, 13.0, 14.5, 16.0),
    "tmin": (2.0, 4.0, 6.5, 9.0, 11.0),
    "tmax": (16.5, 18.5, 20.5, 22.5, 24.0),
    "pet": (3.0, 6.0, 9.0, 12.0, 15.0),
}

MISSING_COLOR = "#CCCCCC"
NO_DATA_LABEL = "Sin dato"


def edges_at_or_below(value: Column, edges) -> Column:
    """Number of edges <= value (NULL when value is NULL)."""
    out = None
    for e in edges:
        term = F.when(value >= F.lit(e), 1).otherwise(0)
        out = term if out is None else out + term
    return F.when(value.isNotNull(), out)


@dataclass(frozen=True)
class IndexScale:
    """A drought-index scale: edges, and whether a high value is dry."""

    edges: tuple
    high_is_dry: bool = False

    def severity(self, value) -> Column:
        n = edges_at_or_below(finite(value), self.edges)
        return (n if self.high_is_dry else F.lit(len(self.edges)) - n).cast("int")


SPI_SCALE = IndexScale(SPI_EDGES)
PDSI_SCALE = IndexScale(PDSI_EDGES)
EDDI_SCALE = IndexScale(EDDI_EDGES, high_is_dry=True)


def _lookup(key: Column, pairs) -> Column:
    m = F.create_map(*[x for k, v in pairs for x in (F.lit(k), F.lit(v))])
    return F.when(key.isNotNull(), m[key])


def drought_category(severity) -> Column:
    """Class label of a drought severity (NULL stays NULL)."""
    return _lookup(col_of(severity), [(s, label) for s, label, _ in DROUGHT_CLASSES])


def drought_color(severity) -> Column:
    """Class colour of a drought severity (NULL stays NULL)."""
    return _lookup(col_of(severity), [(s, color) for s, _, color in DROUGHT_CLASSES])


def index_severity(value, var=None, scale: IndexScale | None = None) -> Column:
    """Severity of an index value.

    With ``scale`` given, that scale; otherwise chosen per row from ``var``:
    PDSI and EDDI have their own scales, every other index uses the SPI edges.
    """
    if scale is not None:
        return scale.severity(value)
    v = F.upper(F.trim(col_of(var)))
    return (
        F.when(v == "PDSI", PDSI_SCALE.severity(value))
        .when(v == "EDDI", EDDI_SCALE.severity(value))
        .otherwise(SPI_SCALE.severity(value))
    )


def with_drought_class(df, value="value", var=None, scale: IndexScale | None = SPI_SCALE, color=True):
    """Add ``category``, ``color`` (optional) and ``severity`` columns from an index value."""
    sev = index_severity(value, var=var, scale=None if var is not None else scale)
    df = df.withColumn("severity", sev)
    df = df.withColumn("category", drought_category("severity"))
    if color:
        df = df.withColumn("color", drought_color("severity"))
    return df


def quintile_severity(value, p20, p40, p60, p80) -> Column:
    """1 + number of quintile cuts <= value; high values are dry (5). NULL value gives NULL."""
    v = finite(value)
    n = None
    for c in (p20, p40, p60, p80):
        term = F.when(v >= col_of(c), 1).otherwise(0)
        n = term if n is None else n + term
    return F.when(v.isNotNull(), F.lit(1) + n).cast("int")


def variable_class(value, var) -> Column:
    """Palette class 0..5 of a meteorological value, chosen by its (normalised) variable name."""
    v = finite(value)
    name = F.lower(F.trim(col_of(var)))
    out = None
    for key, edges in VARIABLE_EDGES.items():
        branch = edges_at_or_below(v, edges)
        out = F.when(name == key, branch) if out is None else out.when(name == key, branch)
    return out.cast("int")


def variable_label(klass) -> Column:
    return _lookup(col_of(klass), [(k, label) for k, label, _ in VARIABLE_CLASSES])


def variable_color(klass) -> Column:
    return _lookup(col_of(klass), [(k, color) for k, _, color in VARIABLE_CLASSES])
