"""Reports that rebuild the past of a board from its issues' changelogs.

What an issue was at some time follows from the last change up to then; before
its first change it was what that change says it came from.  Both reports work
on the changelog arrays inside each issue and only then group across issues.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions import times
from lakeshore.plans import issues
from lakeshore.sources.tables import read_table

# Story points are summed as decimals, so that what leaves a status takes away exactly what it added.
POINTS = "decimal(38,10)"


def lasting_changes(changes: Column) -> Column:
    """``changes`` without those that another one at the same time replaced."""
    return F.filter(changes, lambda c, k: ~F.coalesce(F.try_element_at(changes, k + 2)["at"] == c["at"], F.lit(False)))


# ---------------------------------------------------------------- sprints

def sprint_presence(docs: DataFrame) -> DataFrame:
    """One row per issue and sprint it was ever in: board_id, sprint_id, ``inside`` (an array of time and whether it is in
    from then on, the first without a time), points and resolved_at."""
    change = F.col("_changes")
    first = F.struct(F.lit(None).cast("timestamp_ntz").alias("at"), issues.sprint_ids(F.split(change[0]["from"], ",")).alias("sprints"))
    later = F.transform(lasting_changes(change), lambda c: F.struct(c["at"].alias("at"), issues.sprint_ids(F.split(c["to"], ",")).alias("sprints")))
    rows = docs.select("board_id", F.col("fields.customfield_10002").alias("points"), times.parse_tracker_time("fields.resolutiondate").alias("resolved_at"),
                       issues.changes_over_time(issues.is_sprint_change).alias("_changes")).where(F.size("_changes") > 0)
    stated = rows.withColumn("_states", F.concat(F.array(first), later)).drop("_changes")
    named = stated.withColumn("sprint_id", F.explode(F.array_distinct(F.flatten("_states.sprints"))))
    inside = F.transform("_states", lambda s: F.struct(s["at"].alias("at"), F.array_contains(s["sprints"], F.col("sprint_id")).alias("is_in")))
    return named.select("board_id", "sprint_id", inside.alias("inside"), "points", "resolved_at")


def is_in_at(time: Column) -> Column:
    """Whether the issue is in the sprint at ``time``."""
    return F.element_at(F.filter("inside", lambda s: s["at"].isNull() | (s["at"] <= time)), -1)["is_in"]


def sprint_outcomes(sprints: DataFrame, docs: DataFrame, as_of: dt.date = issues.DEFAULT_AS_OF) -> DataFrame:
    """Issues committed, added, removed and completed for every started row of the sprint table.

    A sprint closes when it was completed, or at the end of ``as_of``.  Committed issues are in it at its start, added ones
    enter later, removed ones are committed or added but gone at closing, and completed ones are in it at closing and were
    resolved in between.  So committed + added - removed issues are in the sprint at closing.
    """
    closing = F.coalesce("complete_at", times.ntz_literal(as_of + dt.timedelta(days=1)))
    rows = sprints.select("board_id", "sprint_id", "name", "start_at", closing.alias("closing")).where(F.col("start_at") <= F.col("closing"))
    period = ["board_id", "sprint_id", "start_at", "closing"]
    start, end = F.col("start_at"), F.col("closing")
    enters = F.exists("inside", lambda s: F.coalesce((s["at"] > start) & (s["at"] <= end), F.lit(False)) & s["is_in"])
    seen = rows.select(period).distinct().join(sprint_presence(docs), ["board_id", "sprint_id"]).select(
        *period, "points", is_in_at(start).alias("committed"), (~is_in_at(start) & enters).alias("added"), is_in_at(end).alias("stays"),
        F.coalesce(F.col("resolved_at").between(start, end), F.lit(False)).alias("resolved"))
    completed = F.col("stays") & F.col("resolved")
    counts = seen.groupBy(period).agg(
        F.count_if("committed").alias("committed"), F.count_if("added").alias("added"),
        F.count_if((F.col("committed") | F.col("added")) & ~F.col("stays")).alias("removed"), F.count_if(completed).alias("completed"),
        F.sum(F.when(F.col("committed"), F.col("points"))).alias("committed_points"), F.sum(F.when(completed, F.col("points"))).alias("completed_points"))
    figures = ["committed", "added", "removed", "completed", "committed_points", "completed_points"]
    return rows.join(counts, period, "left").fillna(0, figures).select("board_id", "sprint_id", "name", *figures)


# ---------------------------------------------------------------- statuses

def status_moves(docs: DataFrame, as_of: dt.date = issues.DEFAULT_AS_OF) -> DataFrame:
    """What the issues change in the counts of their board's statuses: board_id, day, status, issues (+1 or -1) and points.

    An issue enters a status on the first day that ends with it, from its creation on, and leaves it on the first day that ends with another.
    """
    created = F.to_date(times.parse_tracker_time("fields.created"))
    change = F.col("_changes")
    rows = docs.select("board_id", created.alias("created"), F.col("fields.status.name").alias("status"),
                       F.coalesce(F.col("fields.customfield_10002"), F.lit(0)).cast(POINTS).alias("points"),
                       issues.changes_over_time(issues.is_status_change).alias("_changes")).where(F.col("created") <= F.lit(as_of))
    # Changes up to the end of the first day only decide what the issue begins with.
    before = F.filter(change, lambda c: F.to_date(c["at"]) <= F.col("created"))
    begins = (F.when(F.size(before) > 0, F.element_at(before, -1)["to_name"]).when(F.size(change) > 0, change[0]["from_name"]).otherwise(F.col("status")))
    after = F.filter(change, lambda c: (F.to_date(c["at"]) > F.col("created")) & (F.to_date(c["at"]) <= F.lit(as_of)))
    stated = rows.select("board_id", "points", F.concat(
        F.array(F.struct(F.col("created").alias("day"), begins.alias("status"))),
        F.transform(after, lambda c: F.struct(F.to_date(c["at"]).alias("day"), c["to_name"].alias("status")))).alias("_states"))
    # Only the last status of a day counts.
    states = F.filter("_states", lambda s, k: ~F.coalesce(F.try_element_at(F.col("_states"), k + 2)["day"] == s["day"], F.lit(False)))
    stated = stated.select("board_id", "points", states.alias("_states"))
    moves = F.concat(
        F.transform("_states", lambda s: F.struct(s["day"].alias("day"), s["status"].alias("status"), F.lit(1).alias("way"))),
        F.transform(F.slice("_states", F.lit(2), F.size("_states")), lambda s, k: F.struct(
            s["day"].alias("day"), F.element_at(F.col("_states"), k + 1)["status"].alias("status"), F.lit(-1).alias("way"))))
    moved = stated.select("board_id", "points", F.inline(moves))
    return moved.select("board_id", "day", "status", F.col("way").cast("long").alias("issues"), (F.col("points") * F.col("way")).cast(POINTS).alias("points"))


def daily_totals(moves: DataFrame, as_of: dt.date = issues.DEFAULT_AS_OF) -> DataFrame:
    """Running totals of ``moves`` at the end of every day up to ``as_of``, for statuses that hold an issue.

    The moves of a day are added up first, so the running sums see at most one row per day of a board's status.
    """
    daily = moves.groupBy("board_id", "status", "day").agg(F.sum("issues").alias("issues"), F.sum("points").alias("points"))
    line = Window.partitionBy("board_id", "status").orderBy("day")
    so_far = line.rowsBetween(Window.unboundedPreceding, 0)
    totals = daily.select("board_id", "status", "day", F.sum("issues").over(so_far).alias("issues"), F.sum("points").over(so_far).alias("points"),
                          F.coalesce(F.date_sub(F.lead("day").over(line), 1), F.lit(as_of)).alias("_until"))
    held = totals.where("issues > 0").withColumn("day", F.explode(F.sequence("day", "_until")))
    return held.select("board_id", "day", "status", "issues", F.col("points").cast("double").alias("points"))


# ---------------------------------------------------------------- queries over a table root

def _documents(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    return issues.mart_documents(read_table(spark, root, "issues"), read_table(spark, root, "boards"), as_of)


def sprint_report(spark: SparkSession, root: str, as_of: dt.date = issues.DEFAULT_AS_OF) -> DataFrame:
    """Outcome of every sprint that has started, for planning and velocity."""
    return sprint_outcomes(issues.issue_mart_sprints(spark, root), _documents(spark, root, as_of), as_of)


def board_status_by_day(spark: SparkSession, root: str, as_of: dt.date = issues.DEFAULT_AS_OF) -> DataFrame:
    """Issues and story points in every status of every board at the end of every day."""
    return daily_totals(status_moves(_documents(spark, root, as_of), as_of), as_of)
