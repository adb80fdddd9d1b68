"""Joins with a small side broadcast only after its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Default row limit for broadcasting a dimension-like side.
BROADCAST_ROW_LIMIT = 2_000_000


def fits_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``small`` has at most ``max_rows`` rows (reads at most one more)."""
    return small.limit(max_rows + 1).count() <= max_rows


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join, broadcasting ``small`` only if it is proven small enough.

    Beyond the limit the join is left to the planner (a shuffle join, with
    adaptive execution splitting skewed keys).
    """
    side = F.broadcast(small) if fits_broadcast(small, max_rows) else small
    return big.join(side, on, how)
