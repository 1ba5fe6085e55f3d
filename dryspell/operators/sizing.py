"""Size-checked broadcasts, and as many partitions as a table's rows need.

A side is broadcast only when its size is known to be small: first from the
optimizer's size estimate (an upper bound computed from file sizes through
filters and aggregates, no job needed), else by counting that it holds at
most ``max_rows`` rows. A larger side is left to
Spark's shuffle joins, which adaptive execution may still turn into a
broadcast at run time once the real size is measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (zones, cells, weights, stations, targets) broadcast by hint.
MAX_BROADCAST_ROWS = 500_000
# Largest optimizer size estimate broadcast without counting (Spark's own default threshold).
MAX_ESTIMATED_BYTES = 10 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes, or None when unavailable."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                       max_bytes: int = MAX_ESTIMATED_BYTES) -> DataFrame:
    """``broadcast(df)`` when its estimated size or its row count is within bounds, else ``df`` unchanged."""
    est = estimated_bytes(df)
    if est is not None and est <= max_bytes:
        return F.broadcast(df)
    return F.broadcast(df) if df.count() <= max_rows else df


# Up to so many partitions, a shuffle writes rows as they come; beyond, each task holds and sorts its own first.
_UNSORTED_PARTITIONS = 200


def partitions_for(table: DataFrame) -> int:
    """Partitions in which to shuffle the rows of ``table``, so that the memory of one task doesn't grow with it.

    Each gets about 250,000 rows, in very large tables up to a million. Rows
    are counted, since files and shuffled rows are packed too well for their
    bytes to tell; on a Parquet table that reads only the footers.
    """
    rows = table.count()
    return max(table.sparkSession.sparkContext.defaultParallelism, min(_UNSORTED_PARTITIONS, rows // 250_000), rows // 1_000_000)
