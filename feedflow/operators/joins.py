"""Join helpers: broadcast only behind a measured size, lookup joins that aggregate
before they multiply rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup side may hold and still be sent whole to every task.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    Every task counts its own rows, so only one number for each reaches the driver. A larger side is left to the planner (a shuffle join, which adaptive
    execution can still turn into a broadcast once the real size is known).
    """
    return F.broadcast(df) if df.count() <= max_rows else df
