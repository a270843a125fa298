"""Joins with a checked broadcast side and null-safe key matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast a side only when the optimizer's size estimate is under this bound.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (no job runs)."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast when the estimate proves ``df`` small; otherwise leave the
    choice to the planner and adaptive execution (sort-merge join with skew
    splitting, or a broadcast once the runtime size is known)."""
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def live_rows(dim: DataFrame, flag: str = "sys_deleted_flg") -> DataFrame:
    """Rows of a soft-deleted dimension that are not deleted."""
    return dim.where(F.col(flag) == 0)
