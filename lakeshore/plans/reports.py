"""Operational reports: job run durations and health, and the access sheet cleanup."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions import times
from lakeshore.functions.text import strip
from lakeshore.operators.ordering import forward_fill
from lakeshore.sinks.writers import csv_report
from lakeshore.sources.tables import read_table

DEFAULT_YEAR, DEFAULT_MONTH = 2026, 11
SHEET_COLUMNS = ["business_area", "database_name", "role_name"]


def completed_runs(runs: DataFrame, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Completed runs started in the month, with day of month and whole seconds of duration."""
    start = F.col("start_at")
    first = dt.datetime(year, month, 1)
    after = dt.datetime(year + month // 12, month % 12 + 1, 1)
    done = runs.where((F.col("state") == "COMPLETED") & (start >= times.ntz_literal(first)) & (start < times.ntz_literal(after))
                      & F.col("end_at").isNotNull())
    return done.select("run_id", "job", F.dayofmonth(start).alias("day"),
                       times.whole_seconds_between(start, F.col("end_at")).cast("bigint").alias("seconds"))


def daily_max_duration(completed: DataFrame) -> DataFrame:
    """Longest completed run per job and day of month; a run listed twice counts once."""
    return (completed.dropDuplicates(["run_id"]).groupBy("job", "day")
            .agg(F.max("seconds").alias("max_seconds"), F.count(F.lit(1)).alias("runs")))


def duration_pivot(daily: DataFrame, days: Sequence[int] | None = None) -> DataFrame:
    """One row per job and one column per day (as text) holding the longest run; null without a run.

    ``days`` may be given to avoid the extra job that finds the distinct days.
    """
    grouped = daily.groupBy("job")
    pivoted = grouped.pivot("day", list(days)) if days is not None else grouped.pivot("day")
    return pivoted.agg(F.max("max_seconds"))


def run_health(runs: DataFrame) -> DataFrame:
    state = F.upper(F.col("state"))
    counted = (runs.groupBy("job", times.month_label(F.col("start_at"), "-").alias("month"))
               .agg(F.count(F.lit(1)).alias("runs"),
                    F.count(F.when(state == "COMPLETED", 1)).alias("completed"),
                    F.count(F.when(state == "FAILED", 1)).alias("failed"),
                    F.count(F.when(state == "RUNNING", 1)).alias("running")))
    return counted.select("job", "month", "runs", "completed", "failed", "running",
                          (F.col("runs") - F.col("completed") - F.col("failed") - F.col("running")).alias("other"),
                          ((F.col("runs") - F.col("completed") - F.col("running")) / F.col("runs")).alias(
                              "failure_share"))


def clean_sheet(sheet: DataFrame, order: Sequence[str], names: Sequence[str] = SHEET_COLUMNS) -> DataFrame:
    """Clean a sparse sheet: drop blank rows, rename columns by position, forward-fill blanks in
    sheet order and normalise text (strip all, lower-case the database name).

    ``order`` names the columns that give the sheet order (for a CSV, the
    ones ``sources.sheets.read_sheet`` adds); the other columns are the data,
    renamed to ``names``.  The fill runs distributed over ranges of that order.
    """
    data_cols = [c for c in sheet.columns if c not in set(order)]
    if len(data_cols) != len(names):
        raise ValueError(f"the sheet has {len(data_cols)} data columns, {len(names)} names are given")
    renamed = sheet.select(*[F.col(c).alias(n) for c, n in zip(data_cols, names)], *order)
    non_blank = renamed.dropna(how="all", subset=list(names))
    filled = forward_fill(non_blank, list(names), [F.col(o) for o in order])
    return filled.select(*order, *[
        (F.lower(strip(n)) if n == "database_name" else strip(n)).alias(n) for n in names])


# ---------------------------------------------------------------- queries over a table root

def completed_runs_month(spark: SparkSession, root: str, year: int = DEFAULT_YEAR,
                         month: int = DEFAULT_MONTH) -> DataFrame:
    return completed_runs(read_table(spark, root, "job_runs"), year, month)


def run_daily_max_duration(spark: SparkSession, root: str, year: int = DEFAULT_YEAR,
                           month: int = DEFAULT_MONTH) -> DataFrame:
    return daily_max_duration(completed_runs_month(spark, root, year, month))


def run_duration_pivot(spark: SparkSession, root: str, year: int = DEFAULT_YEAR,
                       month: int = DEFAULT_MONTH) -> DataFrame:
    return duration_pivot(run_daily_max_duration(spark, root, year, month))


def job_run_health(spark: SparkSession, root: str) -> DataFrame:
    return run_health(read_table(spark, root, "job_runs"))


def publish_duration_report(spark: SparkSession, root: str, target: str, year: int = DEFAULT_YEAR,
                            month: int = DEFAULT_MONTH) -> DataFrame:
    """Write the monthly duration pivot as one header CSV and return the daily values behind it."""
    daily = run_daily_max_duration(spark, root, year, month)
    csv_report(duration_pivot(daily).orderBy("job"), target)
    return daily


def access_sheet_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """The access sheet with every row filled in, for loading into the rights report."""
    sheet = read_table(spark, root, "access_sheet").select("sheet_row", "area", "db", "role")
    return clean_sheet(sheet, ["sheet_row"]).drop("sheet_row")
