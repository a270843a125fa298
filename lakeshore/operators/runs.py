"""Unbroken runs of equal values in ordered rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.operators.ordering import in_ranges


def equal_runs(df: DataFrame, keys: Sequence[str], at: str, values: Sequence[str], ranges: int | None = None) -> DataFrame:
    """One row per run of neighbouring rows of a key, ordered by ``at``, that agree in all ``values``.

    Nulls equal nulls, in keys and in values.  ``at`` must not repeat within a key.  Columns: the keys,
    ``first_at`` (where the run begins), ``next_at`` (where the key's next run begins, null for its last), the values
    and ``rows`` (the run's length).

    A key with very many rows is split over ranges: the first row of a range is compared with the last one before
    it, and a run's length is the distance to the next run's position, wherever that lies.
    """
    # Rows sort by the hash of their key; the key itself only tells apart those that share one.
    rows = df.select(F.xxhash64(*keys).alias("_hash"), F.struct(*keys).alias("_key"), F.col(at).alias("_at"), F.struct(*values).alias("_values"))
    order = [F.col("_hash"), F.col("_key"), F.col("_at")]
    rows = in_ranges(rows, order, ranges)
    within = Window.partitionBy("_range").orderBy(*order)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy("_range").rowsBetween(1, Window.unboundedFollowing)
    row = F.struct("_key", "_values")

    # One row per range: how many rows lie before it, and the last of them.
    ends = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"), F.max_by(row, F.struct(*order)).alias("_last"))
    carried = ends.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"), F.last("_last").over(earlier).alias("_before"))
    numbered = rows.select("*", F.lag(row).over(within).alias("_previous"), F.row_number().over(within).alias("_place"))
    marked = numbered.join(F.broadcast(carried), "_range")
    begins = marked.where(~row.eqNullSafe(F.coalesce("_previous", "_before"))).withColumn("_place", F.col("_offset") + F.col("_place"))

    begin = F.struct("_key", "_at", "_place")
    firsts = begins.groupBy("_range").agg(F.min_by(begin, "_place").alias("_first"))
    # A range may begin no run, so the next one can lie several ranges on.
    whole = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    handed = ends.join(F.broadcast(firsts), "_range", "left").select(
        "_range", F.first("_first", ignorenulls=True).over(later).alias("_handed"), F.sum("_n").over(whole).alias("_total"))
    following = F.coalesce("_following", "_handed")
    runs = begins.withColumn("_following", F.lead(begin).over(within)).join(F.broadcast(handed), "_range")
    return runs.select("_key.*", F.col("_at").alias("first_at"), F.when(following["_key"].eqNullSafe(F.col("_key")), following["_at"]).alias("next_at"),
                       "_values.*", (F.coalesce(following["_place"], F.col("_total") + 1) - F.col("_place")).alias("rows"))
