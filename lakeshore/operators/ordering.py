"""Global order without a single-task window.

A window with no partition runs in one task.  These operators instead
range-partition the rows, count each range, turn the counts into offsets
on a table with one row per range (its size is bounded by the range count,
so broadcasting it is safe) and number or fill rows inside each range.

Spark samples the rows anew for every range shuffle, so ranges drawn twice
differ.  The ranged rows are therefore written once to the shared folder, and
everything that follows reads each row's range from there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.session import written_once

DEFAULT_RANGES = 64


def range_count(df: DataFrame, ranges: int | None) -> int:
    """Ranges to split into: as given, else the session's shuffle partition count."""
    if ranges:
        return ranges
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return int(conf) if conf and conf.isdigit() else DEFAULT_RANGES


def in_ranges(df: DataFrame, order: Sequence[Column], ranges: int | None = None) -> DataFrame:
    """``df`` cut into ranges of ``order``, written once; ``_range`` numbers them in that order.  Ties stay together."""
    ranged = df.repartitionByRange(range_count(df, ranges), *order).withColumn("_range", F.spark_partition_id())
    return written_once(ranged, "ranges")


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                      ranges: int | None = None) -> DataFrame:
    """Add the 1-based position of each row under ``order`` (ties broken by ``order`` only)."""
    ranged = in_ranges(df, order, ranges)
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    local = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (ranged.join(F.broadcast(offsets), "_range")
            .withColumn(name, F.col("_offset") + local)
            .drop("_range", "_offset"))


def forward_fill(df: DataFrame, cols: Sequence[str], order: Sequence[Column],
                 ranges: int | None = None) -> DataFrame:
    """Each null in ``cols`` takes the previous non-null value of its column under ``order``.

    Leading nulls stay null.  Inside a range the fill is a running
    ``last(ignorenulls)``; a range that starts with nulls takes the carry-in
    from the last non-null value of earlier ranges.
    """
    ranged = in_ranges(df, order, ranges)
    running = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    filled = ranged.select("*", *[F.last(c, ignorenulls=True).over(running).alias(f"_fill_{c}") for c in cols])
    # Last non-null value of each column per range, chosen by the order, not by arrival.
    last_vals = ranged.groupBy("_range").agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct(*order))).alias(f"_tail_{c}") for c in cols
    ])
    prior = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_vals.select(
        "_range", *[F.last(f"_tail_{c}", ignorenulls=True).over(prior).alias(f"_carry_{c}") for c in cols]
    )
    out = filled.join(F.broadcast(carry), "_range", "left")
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(f"_fill_{c}"), F.col(f"_carry_{c}")))
    return out.drop("_range", *[f"_fill_{c}" for c in cols], *[f"_carry_{c}" for c in cols])


def next_row(df: DataFrame, group: str, order: Sequence[str], carry: Sequence[str], prefix: str = "next_",
             ranges: int | None = None) -> DataFrame:
    """Add, for each row, the ``carry`` columns of the next row of its ``group`` under ``order``.

    Equivalent to ``lead`` over a window partitioned by ``group``, but a
    large group is split over ranges of (group, order): inside a range
    ``lead`` finds the next row; the last row of a range takes the first row
    of the next non-empty range.  Either way the values are kept only when
    that row belongs to the same group; the last row of a group gets nulls
    and ``<prefix>in_group`` false.
    """
    order_cols = [F.col(group), *[F.col(c) for c in order]]
    ranged = in_ranges(df, order_cols, ranges)
    w = Window.partitionBy("_range").orderBy(*order_cols)
    within = ranged.select("*", F.lead(F.struct(F.col(group).alias("g"), *[F.col(c).alias(c) for c in carry]))
                           .over(w).alias("_lead"))
    firsts = ranged.groupBy("_range").agg(
        F.min_by(F.struct(F.col(group).alias("g"), *[F.col(c).alias(c) for c in carry]),
                 F.struct(*order_cols)).alias("_first"))
    following = Window.orderBy("_range").rowsBetween(1, Window.unboundedFollowing)
    handoff = firsts.select("_range", F.first("_first", ignorenulls=True).over(following).alias("_handoff"))
    joined = within.join(F.broadcast(handoff), "_range", "left")
    nxt = F.coalesce(F.col("_lead"), F.col("_handoff"))
    in_group = F.coalesce(nxt["g"] == F.col(group), F.lit(False))
    return joined.select(*df.columns, *[F.when(in_group, nxt[c]).alias(f"{prefix}{c}") for c in carry],
                         in_group.alias(f"{prefix}in_group"))
