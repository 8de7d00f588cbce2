"""Join helpers that decide between broadcast and shuffle from a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension side is broadcast only when it holds at most this many rows.
# Two million narrow rows stay well below Spark's 8 GB broadcast limit.
BROADCAST_MAX_ROWS = 2_000_000


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | list[str], how: str = "inner",
                   max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a large table with a small one.

    The small side is counted first (for a manifest-sized table this reads
    Parquet footers only). When the count is within `max_rows` it is
    broadcast, so the large side is never shuffled; otherwise Spark plans an
    ordinary shuffle join and adaptive execution splits skewed partitions.
    """
    if dim.count() <= max_rows:
        dim = F.broadcast(dim)
    return fact.join(dim, on=on, how=how)
