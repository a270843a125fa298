"""Concatenate frames of the same kind (per-job results, feed pages), keeping duplicates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_batches(*frames: DataFrame, allow_missing_columns: bool = False) -> DataFrame:
    """Union by column name; with ``allow_missing_columns`` a column absent from a frame is null there."""
    if not frames:
        raise ValueError("nothing to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing_columns), frames)
