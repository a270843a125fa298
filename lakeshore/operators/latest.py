"""Keep one row per key: the first in a given order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per key (nulls in keys group together), the first under ``order``.

    Planned as a window with a group limit of one: Spark trims every map
    partition to its best row per key before the shuffle, so a key holding
    a large share of the rows costs one row per map task on the wire.
    Add enough ``order`` columns to make the pick deterministic; a retried
    task then reproduces the same row.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def first_n_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows per key with their 1-based rank (a per-key top-k)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
