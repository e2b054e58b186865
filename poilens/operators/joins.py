"""Join helpers: broadcast only what is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 2_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Counting stops after ``max_rows + 1`` rows, so checking a large table costs
    little more than checking a small one.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it is proven small, else unchanged.

    Beyond the bound the join stays a shuffle join, where adaptive execution
    splits a skewed key's partition across several tasks.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df
