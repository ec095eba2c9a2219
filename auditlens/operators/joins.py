"""Join helpers: broadcasting only sides whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables (directory, networks, watchlist) are broadcast up to this many rows;
# beyond it the join is left to a shuffle join, which adaptive execution can still
# turn into a broadcast or split for skew.
DEFAULT_BROADCAST_ROWS = 2_000_000


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when its row count is proven small, else ``df`` unchanged."""
    return F.broadcast(df) if fits(df, max_rows) else df
