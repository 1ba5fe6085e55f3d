"""Window and top-1 operators over pre-aggregated series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def rolling_total(df: DataFrame, n: int, by="cell_id", order: str = "month", value: str = "value",
                  out: str = "total") -> DataFrame:
    """Sum of the last ``n`` rows per ``by`` in ``order``; only full windows survive.

    The frame counts rows, not calendar months, so gaps are spanned. Feed it
    one row per series step (pre-aggregated), which bounds every window
    partition by the length of one series.
    """
    by = [by] if isinstance(by, str) else list(by)
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(-(n - 1), 0)
    return (
        df.withColumn(out, F.sum(value).over(w))
        .withColumn("_n", F.count(value).over(w))
        .where(F.col("_n") == n)
        .drop("_n")
    )


def top1(df: DataFrame, by, order_cols, keep) -> DataFrame:
    """One row per ``by``: the row with the smallest ``order_cols`` tuple, as a hash aggregate.

    ``min(struct(order..., keep...))`` aggregates partially before the shuffle,
    unlike a ``row_number`` window, so a hot key costs no more than any other.
    """
    by = [by] if isinstance(by, str) else list(by)
    order_names = [f"_o{i}" for i in range(len(order_cols))]
    s = F.struct(*[c.alias(n) for c, n in zip(order_cols, order_names)], *[F.col(k).alias(k) for k in keep])
    return df.groupBy(*by).agg(F.min(s).alias("_best")).select(*by, *[F.col("_best")[k].alias(k) for k in keep])
