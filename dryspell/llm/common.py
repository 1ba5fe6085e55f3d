"""Column helpers and joins shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"

#: A side of a join is broadcast only after it was counted and has at most this many (short) rows.
BROADCAST_ROWS = 50_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is evaluated once per row however often ``body`` refers to it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text as an array, unchanged; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def uniform(*seed: Column) -> Column:
    """A number in [0, 1) that depends only on ``seed``, so that a task that runs again draws it again."""
    return F.shiftrightunsigned(F.xxhash64(*seed), 11) * F.lit(2.0**-53)


def join_counted(df: DataFrame, side: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join a materialised key table to ``df``; null keys match each other.

    The table is broadcast if it is short, so that a key with a large share
    of the rows needs no shuffle. A longer one is joined by a shuffle, in which
    adaptive execution splits such keys.
    """
    side = side.withColumnRenamed(key, "_side_key")
    short = side.count() <= BROADCAST_ROWS
    joined = df.join(F.broadcast(side) if short else side, df[key].eqNullSafe(side["_side_key"]), how)
    return joined.drop("_side_key")
