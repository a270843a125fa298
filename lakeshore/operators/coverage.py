"""How much of a period is covered by intervals that may overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions.times import whole_seconds_between
from lakeshore.operators.ordering import in_ranges


def covered_seconds(periods: DataFrame, intervals: DataFrame, key: str, start: str, end: str, ranges: int | None = None) -> DataFrame:
    """``periods`` with ``seconds``, the time that intervals of their ``key`` cover, and ``intervals``, how many do.

    Both tables have ``key``, ``start`` and ``end`` (whole seconds).  Overlaps count once.  Intervals without a start or end,
    or that do not end after their start, cover nothing; periods that do not are covered by none.  Repeated periods stay.

    Begins and ends lie on one time line, with the periods' bounds among them.  Running totals along it say how many
    intervals are open and how much time was covered so far, and a period's figures are the differences between its
    bounds.  Nothing is paired, so many intervals of one key cost no more than those of many, and the totals run over ranges, so
    they need not meet in one task.  Every interval that opens also closes, so a key leaves no trace in the next one's totals.
    """
    whole = intervals.where(F.col(start) < F.col(end))
    edges = [whole.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(1).alias("_kind"), F.lit(opens).alias("_opens"),
                          F.lit(1 - opens).alias("_closes"), F.lit(None).cast(periods.schema).alias("_period"), F.lit(0).cast("long").alias("_copies"))
             for at, opens in ((start, 1), (end, 0))]
    # Equal periods travel once.  A period's end is read before what happens at that time, its start after it.
    copies = periods.groupBy(*periods.columns).agg(F.count(F.lit(1)).alias("_copies"))
    bounds = [copies.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(kind).alias("_kind"), F.lit(0).alias("_opens"), F.lit(0).alias("_closes"),
                            F.struct(*periods.columns).alias("_period"), "_copies") for at, kind in ((end, 0), (start, 2))]
    line = edges[0].unionByName(edges[1]).unionByName(bounds[0]).unionByName(bounds[1])
    order = [F.col("_key"), F.col("_at"), F.col("_kind")]
    line = in_ranges(line, order, ranges)

    within = Window.partitionBy("_range").orderBy(*order, "_opens", "_period")
    so_far = within.rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ends = line.groupBy("_range").agg(F.sum("_opens").alias("_opens"), F.sum("_closes").alias("_closes"), F.max_by("_at", F.struct(*order)).alias("_at"))
    carried = ends.select("_range", F.coalesce(F.sum("_opens").over(earlier), F.lit(0)).alias("_opened_before"),
                          F.coalesce(F.sum("_closes").over(earlier), F.lit(0)).alias("_closed_before"), F.last("_at").over(earlier).alias("_before"))
    counted = line.join(F.broadcast(carried), "_range").select(
        "*", (F.col("_opened_before") + F.sum("_opens").over(so_far)).alias("_opened"), (F.col("_closed_before") + F.sum("_closes").over(so_far)).alias("_closed"),
        F.coalesce(F.lag("_at").over(within), "_before").alias("_since"))
    open_until_now = F.col("_opened") - F.col("_opens") > F.col("_closed") - F.col("_closes")
    timed = counted.withColumn("_passed", F.when(open_until_now, whole_seconds_between(F.col("_since"), F.col("_at"))).otherwise(0))
    passed = timed.groupBy("_range").agg(F.sum("_passed").alias("_sum")).select("_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_passed_before"))
    timed = timed.join(F.broadcast(passed), "_range").withColumn("_covered", F.col("_passed_before") + F.sum("_passed").over(so_far))

    at_end, at_start = F.col("_kind") == 0, F.col("_kind") == 2
    both = timed.where("_kind != 1").groupBy("_period").agg(
        F.max("_copies").alias("_copies"),
        (F.max(F.when(at_end, F.col("_covered"))) - F.max(F.when(at_start, F.col("_covered")))).alias("_seconds"),
        (F.max(F.when(at_end, F.col("_opened"))) - F.max(F.when(at_start, F.col("_closed")))).alias("_intervals"))
    lasts = F.coalesce(F.col(f"_period.{start}") < F.col(f"_period.{end}"), F.lit(False))
    figures = both.select("_period", F.when(lasts, F.col("_seconds")).otherwise(0).alias("seconds"), F.when(lasts, F.col("_intervals")).otherwise(0).alias("intervals"),
                          F.explode(F.sequence(F.lit(1).cast("long"), "_copies")).alias("_copy"))
    return figures.select("_period.*", "seconds", "intervals")
