"""Continuous colour scales computed as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dryspell.functions.classes import MISSING_COLOR
from dryspell.functions.util import col_of

# Five-stop sequential ramp: position and RGB of each stop (dark blue, blue,
# cyan, yellow, red).
RAMP_STOPS = (
    (0.00, (30, 58, 138)),
    (0.25, (37, 99, 235)),
    (0.50, (6, 182, 212)),
    (0.75, (250, 204, 21)),
    (1.00, (220, 38, 38)),
)

# Two-stop rainfall ramp: dry (low) red to wet (high) blue.
PRECIP_RAMP = ((220, 38, 38), (37, 99, 235))

# Diverging anomaly scale: full-strength channel, grey for an exact zero.
DIVERGING_FULL = 220
DIVERGING_ZERO = (200, 200, 200)


def _hex(r, g, b, upper=False) -> Column:
    fmt = "#%02X%02X%02X" if upper else "#%02x%02x%02x"
    return F.format_string(fmt, r.cast("int"), g.cast("int"), b.cast("int"))


def ramp_color(value, lo, hi) -> Column:
    """Min-max scaled five-stop ramp colour; grey when the value is missing or lo == hi.

    Within each quarter of the ramp, every channel is ``floor(a + (b - a) * f)``,
    ``f`` being the position inside that quarter.
    """
    v, lo, hi = col_of(value), col_of(lo), col_of(hi)
    t = F.least(F.greatest((v - lo) / (hi - lo), F.lit(0.0)), F.lit(1.0))
    q = F.least(F.floor(t / F.lit(0.25)), F.lit(3)).cast("int")
    f = (t - q * F.lit(0.25)) / F.lit(0.25)
    channels = []
    for ch in range(3):
        a = F.element_at(F.array(*[F.lit(s[1][ch]) for s in RAMP_STOPS[:-1]]), q + 1)
        b = F.element_at(F.array(*[F.lit(s[1][ch]) for s in RAMP_STOPS[1:]]), q + 1)
        channels.append(F.floor(a + (b - a) * f))
    color = _hex(*channels)
    return F.when(v.isNull() | lo.isNull() | hi.isNull() | (hi == lo), F.lit(MISSING_COLOR)).otherwise(color)


def precip_ramp_color(value, lo, hi, constant: float | None = None) -> Column:
    """Min-max scaled red-to-blue rainfall colour, each channel truncated; grey when missing.

    Where lo == hi, the colour is the one at ``constant`` of the ramp (0 to 1), or grey without it.
    """
    v, lo, hi = col_of(value), col_of(lo), col_of(hi)
    t = F.when(hi == lo, F.lit(constant)).otherwise(F.least(F.greatest((v - lo) / (hi - lo), F.lit(0.0)), F.lit(1.0)))
    (r0, g0, b0), (r1, g1, b1) = PRECIP_RAMP
    ch = [F.floor(F.lit(a) + F.lit(b - a) * t) for a, b in ((r0, r1), (g0, g1), (b0, b1))]
    return F.when(v.isNull() | t.isNull(), F.lit(MISSING_COLOR)).otherwise(_hex(*ch))


def normal_color(value, lo, hi) -> Column:
    """Colour of normal rainfall between a map's extremes, wet teal over green to dry orange; channels rounded.

    A map of equal values has the colour halfway.
    """
    x = F.when(col_of(hi) == col_of(lo), 0.5).otherwise(1 - (col_of(value) - col_of(lo)) / (col_of(hi) - col_of(lo)))
    red = F.when(x < 0.66, 180 * x / 0.66).otherwise(180 + 60 * (x - 0.66) / 0.34)
    green = F.when(x < 0.33, 120 + 110 * x / 0.33).otherwise(230.0)
    blue = F.when(x < 0.5, 230.0).otherwise(230 - 360 * (x - 0.5))
    return _hex(*[F.floor(c + 0.5) for c in (red, green, blue)])


def diverging_color(value, magnitude) -> Column:
    """Red for negative, blue for positive, scaled by ``magnitude``; upper-case hex.

    ``value`` must already be cleaned (NULL unless finite); missing gives grey.
    """
    v, m = col_of(value), col_of(magnitude)
    r = F.least(F.abs(v) / m, F.lit(1.0))
    weak = F.floor(F.lit(float(DIVERGING_FULL)) * (F.lit(1.0) - r))
    full = F.lit(DIVERGING_FULL)
    neg = _hex(full, weak, weak, upper=True)
    pos = _hex(weak, weak, full, upper=True)
    zero = "#%02X%02X%02X" % DIVERGING_ZERO
    return (
        F.when(v.isNull() | m.isNull(), F.lit(MISSING_COLOR))
        .when(v < 0, neg)
        .when(v > 0, pos)
        .otherwise(F.lit(zero))
    )
