"""Landed-file reconciliation and refiling.

A file listing (key, size, modified_at) is the input: from an object-store
inventory, ``sources.listing.file_inventory`` or any manifest table.  The
jobs find input files with no processed output, build storage events for
the next batch, drain the whole backlog in batches, measure processing
latency and plan the refiling of exports under day folders.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.paths import base_name, date_from_name, file_stem, partition_path, storage_event
from lakeshore.functions.times import ntz_literal
from lakeshore.operators.latest import first_n_per_key
from lakeshore.operators.ordering import global_row_number
from lakeshore.sinks.files import copy_files, copy_once
from lakeshore.sinks.versions import commit_version, current_version, new_version_name, read_current, write_version
from lakeshore.sources.tables import read_table

DEFAULT_BUCKET = "landing-bucket"
DEFAULT_LIMIT = 10


def _deny_frame(deny: DataFrame | Iterable[str]) -> DataFrame | list[str]:
    return deny if isinstance(deny, DataFrame) else sorted(set(deny))


def _drop_denied(df: DataFrame, deny: DataFrame | Iterable[str]) -> DataFrame:
    d = _deny_frame(deny)
    if isinstance(d, DataFrame):
        return df.join(d.select(F.col(d.columns[0]).alias("key")), "key", "left_anti")
    return df.where(~F.col("key").isin(d)) if d else df


class Areas:
    """Prefixes of the input, output and error areas of a listing."""

    def __init__(self, input_prefix: str = "landing/", output_prefix: str = "processed/",
                 error_prefix: str = "errors/"):
        self.input_prefix, self.output_prefix, self.error_prefix = input_prefix, output_prefix, error_prefix

    def inputs(self, listing: DataFrame) -> DataFrame:
        """Non-empty input files with their stem."""
        return (listing.where(F.col("key").startswith(self.input_prefix) & (F.col("size") > 0))
                .select("key", "size", "modified_at", file_stem("key").alias("stem")))

    def stems(self, listing: DataFrame, prefix: str) -> DataFrame:
        return listing.where(F.col("key").startswith(prefix)).select(file_stem("key").alias("stem")).distinct()

    def outputs(self, listing: DataFrame) -> DataFrame:
        return self.stems(listing, self.output_prefix)

    def errors(self, listing: DataFrame) -> DataFrame:
        return self.stems(listing, self.error_prefix)


def pending_files(listing: DataFrame, deny: DataFrame | Iterable[str] = (), areas: Areas | None = None,
                  errors_exist: Column | None = None) -> DataFrame:
    """Input files whose stem has no output; if any error marker exists, only failed stems; minus ``deny``.

    The error rule is conditional on the error area being non-empty.  It is
    evaluated lazily with a scalar count, so the plan stays one query;
    ``errors_exist`` overrides it when ``listing`` is only part of a larger
    listing whose error area decides.
    """
    a = areas or Areas()
    inputs, outputs, errors = a.inputs(listing), a.outputs(listing), a.errors(listing)
    unprocessed = inputs.join(outputs, "stem", "left_anti")
    no_errors = ~errors_exist if errors_exist is not None else errors.select(F.count(F.lit(1))).scalar() == 0
    marked = unprocessed.join(errors.withColumn("_failed", F.lit(True)), "stem", "left")
    retried = marked.where(F.coalesce(F.col("_failed"), F.lit(False)) | no_errors).drop("_failed")
    return _drop_denied(retried, deny).select("key", "size", "modified_at", "stem")


def reconciliation_counts(listing: DataFrame, deny: Iterable[str] = (), areas: Areas | None = None) -> DataFrame:
    """The counts behind a dispatcher run, in one grouping by stem and one global aggregate."""
    a = areas or Areas()
    deny_list = sorted(set(deny))
    key, size = F.col("key"), F.col("size")
    is_input = key.startswith(a.input_prefix) & (size > 0)
    per_file = listing.select(
        file_stem("key").alias("stem"),
        is_input.cast("int").alias("_in"),
        (is_input & key.isin(deny_list)).cast("int").alias("_in_denied") if deny_list else F.lit(0).alias("_in_denied"),
        key.startswith(a.output_prefix).cast("int").alias("_out"),
        key.startswith(a.error_prefix).cast("int").alias("_err"))
    per_stem = per_file.groupBy("stem").agg(
        F.sum("_in").alias("inputs"), F.sum("_in_denied").alias("denied"),
        (F.max("_out") > 0).alias("has_output"), (F.max("_err") > 0).alias("has_error"))
    open_ = ~F.col("has_output")
    totals = per_stem.agg(
        F.sum("inputs").alias("input_files"),
        F.sum(F.col("has_output").cast("int")).alias("output_stems"),
        F.sum(F.col("has_error").cast("int")).alias("error_stems"),
        F.sum(F.when(open_, F.col("inputs")).otherwise(0)).alias("pending_before_errors"),
        F.sum(F.when(open_ & F.col("has_error"), F.col("inputs")).otherwise(0)).alias("_open_failed"),
        F.sum(F.when(open_ & F.col("has_error"), F.col("denied")).otherwise(0)).alias("_open_failed_denied"),
        F.sum(F.when(open_, F.col("denied")).otherwise(0)).alias("_open_denied"))
    use_errors = F.col("error_stems") > 0
    before_deny = F.when(use_errors, F.col("_open_failed")).otherwise(F.col("pending_before_errors"))
    denied = F.when(use_errors, F.col("_open_failed_denied")).otherwise(F.col("_open_denied"))
    return totals.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("input_files", "output_stems", "error_stems", "pending_before_errors")],
        F.coalesce(before_deny, F.lit(0)).cast("bigint").alias("pending_before_deny"),
        F.coalesce(before_deny - denied, F.lit(0)).cast("bigint").alias("pending"))


def next_batch_events(pending: DataFrame, bucket: str = DEFAULT_BUCKET, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The first ``limit`` pending files in key order, each with its storage event body (a top-k)."""
    batch = pending.orderBy("key").limit(limit)
    return batch.select("key", "size", storage_event(F.lit(bucket), F.col("key"), F.col("size")).alias("body"))


def backlog_batches(pending: DataFrame, bucket: str = DEFAULT_BUCKET, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Every pending file with its dispatch batch: batch 1 holds the first ``limit`` keys, and so on.

    Positions come from a distributed global numbering, so no task holds the
    whole backlog.
    """
    numbered = global_row_number(pending.select("key", "size"), [F.col("key")], "_pos")
    return numbered.select(
        "key", (F.floor((F.col("_pos") - 1) / limit) + 1).cast("bigint").alias("batch"),
        storage_event(F.lit(bucket), F.col("key"), F.col("size")).alias("body"))


def processing_latency(listing: DataFrame, input_prefix: str = "landing/", output_prefix: str = "processed/") -> DataFrame:
    """Per source and landing day: inputs, processed inputs, mean and longest wait to the first output."""
    inputs = listing.where(F.col("key").startswith(input_prefix)).select(
        F.split_part(F.col("key"), F.lit("/"), F.lit(2)).alias("source"),
        F.to_date("modified_at").alias("day"), "modified_at", file_stem("key").alias("stem"))
    first_out = (listing.where(F.col("key").startswith(output_prefix))
                 .groupBy(file_stem("key").alias("stem")).agg(F.min("modified_at").alias("_first")))
    joined = inputs.join(first_out, "stem", "left")
    wait = F.timestamp_diff("SECOND", F.col("modified_at"), F.col("_first"))
    return (joined.groupBy("source", "day")
            .agg(F.count(F.lit(1)).alias("inputs"), F.count("_first").alias("processed"),
                 F.avg(wait).alias("mean_wait_seconds"), F.max(wait).cast("bigint").alias("max_wait_seconds")))


def refile_plan(listing: DataFrame, prefix: str = "exports/", regex: str = r"\d{4}_\d{2}_\d{2}",
                fmt: str = "yyyy_MM_dd", shift: int = 0, target: str = "refiled") -> DataFrame:
    """Where each export belongs under year/month/day folders, with a status per file.

    status is the first of: 'no_date', 'invalid_date', 'exists' (the target
    key is already listed), 'collision' (several files map to one target
    key), 'move'.
    """
    files = listing.where(F.col("key").startswith(prefix)).select("key")
    name = base_name(F.col("key"))
    match, day = date_from_name(F.col("key"), regex, fmt, shift)
    planned = files.select("key", name.alias("_name"), match.alias("_match"), day.alias("_day")).withColumn(
        "target_key", F.when(F.col("_day").isNotNull(),
                             F.concat(F.lit(target.rstrip("/") + "/"), partition_path(F.col("_day")), F.lit("/"),
                                      F.col("_name"))))
    counts = planned.where(F.col("target_key").isNotNull()).groupBy("target_key").agg(
        F.count(F.lit(1)).alias("_sharing"))
    # Only keys under the target area can be targets, so the existence check shuffles just those.
    existing = (listing.where(F.col("key").startswith(target.rstrip("/") + "/"))
                .select(F.col("key").alias("target_key")).distinct().withColumn("_exists", F.lit(True)))
    joined = planned.join(counts, "target_key", "left").join(existing, "target_key", "left")
    status = (F.when(F.col("_match") == "", "no_date")
              .when(F.col("_day").isNull(), "invalid_date")
              .when(F.coalesce(F.col("_exists"), F.lit(False)), "exists")
              .when(F.col("_sharing") > 1, "collision")
              .otherwise("move"))
    return joined.select("key", "target_key", status.alias("status"))


def recent_files(listing: DataFrame, prefix: str = "landing/", since: dt.datetime = dt.datetime(2026, 11, 1),
                 pattern: str | None = None) -> DataFrame:
    """Non-empty files under ``prefix`` modified since ``since`` whose name matches ``pattern`` (a search)."""
    cond = F.col("key").startswith(prefix) & (F.col("size") > 0) & (F.col("modified_at") >= ntz_literal(since))
    if pattern is not None:
        cond = cond & base_name(F.col("key")).rlike(pattern)
    return listing.where(cond).select("key", "size", "modified_at")


def latest_file(listing: DataFrame, prefix: str = "warehouse/") -> DataFrame:
    """The most recently modified file under ``prefix``; the smallest key wins a tie."""
    return (listing.where(F.col("key").startswith(prefix))
            .orderBy(F.col("modified_at").desc(), F.col("key").asc()).limit(1)
            .select("key", "size", "modified_at"))


def sample_files(listing: DataFrame, as_of: dt.date, days: int = 2, files: int = 2,
                 prefix: str = "warehouse/") -> DataFrame:
    """The first ``files`` keys of each table's day folders for ``as_of`` and the days before."""
    pattern = "^" + prefix.replace(".", r"\.") + r"([^/]+)/year=(\d{4})/month=(\d{2})/day=(\d{2})/"
    wanted = [as_of - dt.timedelta(days=i) for i in range(days)]
    under = listing.where(F.col("key").rlike(pattern)).select(
        F.regexp_extract("key", pattern, 1).alias("table"),
        F.concat_ws("-", *[F.regexp_extract("key", pattern, i) for i in (2, 3, 4)]).try_cast("date").alias("day"),
        "key")
    chosen = first_n_per_key(under.where(F.col("day").isin(wanted)), ["table", "day"], [F.col("key")], files)
    return chosen.select("table", "day", "key", F.col("rank").cast("int").alias("rank"))


# ---------------------------------------------------------------- queries over a table root

def _listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_files")


def pending_input_files(spark: SparkSession, root: str, deny: Iterable[str] = ()) -> DataFrame:
    return pending_files(_listing(spark, root), deny)


def file_reconciliation_counts(spark: SparkSession, root: str, deny: Iterable[str] = ()) -> DataFrame:
    return reconciliation_counts(_listing(spark, root), deny)


def file_event_dispatch(spark: SparkSession, root: str, bucket: str = DEFAULT_BUCKET,
                        limit: int = DEFAULT_LIMIT) -> DataFrame:
    return next_batch_events(pending_files(_listing(spark, root)), bucket, limit)


def file_backlog_drain(spark: SparkSession, root: str, bucket: str = DEFAULT_BUCKET,
                       limit: int = DEFAULT_LIMIT) -> DataFrame:
    return backlog_batches(pending_files(_listing(spark, root)), bucket, limit)


def file_processing_latency(spark: SparkSession, root: str) -> DataFrame:
    return processing_latency(_listing(spark, root))


def date_partition_refile(spark: SparkSession, root: str) -> DataFrame:
    return refile_plan(_listing(spark, root))


def recent_nonempty_files(spark: SparkSession, root: str) -> DataFrame:
    return recent_files(_listing(spark, root))


def newest_file(spark: SparkSession, root: str) -> DataFrame:
    return latest_file(_listing(spark, root))


def dev_sample_refresh(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 11, 30)) -> DataFrame:
    return sample_files(_listing(spark, root), as_of)



# ---------------------------------------------------------------- jobs with side effects

log = logging.getLogger(__name__)


def dispatch_next_batch(listing: DataFrame, handler: Callable[[Iterable], None], bucket: str = DEFAULT_BUCKET,
                        limit: int = DEFAULT_LIMIT, deny: Iterable[str] = ()) -> DataFrame:
    """One dispatcher run: log the reconciliation counts, then hand each event of the next
    batch to ``handler`` on the executors (called once per partition with its rows).

    A task retried after a lost executor hands its events again, so the
    handler should be idempotent per key.
    """
    counts = reconciliation_counts(listing, deny).first()
    log.info("dispatch counts: %s", counts.asDict() if counts else {})
    events = next_batch_events(pending_files(listing, deny), bucket, limit)
    events.foreachPartition(handler)
    return events


def drain_backlog(spark: SparkSession, listing: DataFrame, workspace: str, handler: Callable[[Iterable], None],
                  bucket: str = DEFAULT_BUCKET, limit: int = DEFAULT_LIMIT, deny: Iterable[str] = ()) -> DataFrame:
    """Dispatch every pending file, ``limit`` at a time, recording each batch before the next.

    The batch plan is fixed once in ``workspace``/plan, so a restart sees the
    same batches; a batch recorded under ``workspace``/dispatched is never
    handed out again.  A handler error fails the run at once.  Spark's driver
    only loops over batch numbers.  A retried task hands its events again, so
    the handler should be idempotent per key.
    """
    plan_root = f"{workspace}/plan"
    if current_version(spark, plan_root) is None:
        write_version(backlog_batches(pending_files(listing, deny), bucket, limit), plan_root)
    plan = read_current(spark, plan_root)
    last = plan.agg(F.max("batch")).first()[0] or 0
    for batch in range(1, last + 1):
        record = f"{workspace}/dispatched/batch={batch:012d}"
        if current_version(spark, record) is not None:
            continue
        rows = plan.where(F.col("batch") == batch)
        rows.foreachPartition(handler)
        write_version(rows, record)
    return plan


def refile_exports(spark: SparkSession, listing: DataFrame, src_root: str, dst_root: str, ledger: str,
                   dry_run: bool = False, **plan_options) -> DataFrame:
    """Copy every export whose plan status is 'move' to its day folder, once.

    The ledger records copied source keys, so a rerun copies nothing twice;
    a dry run only returns the plan.
    """
    plan = refile_plan(listing, **plan_options)
    if not dry_run:
        copy_once(spark, plan.where(F.col("status") == "move"), src_root, dst_root, ledger)
    return plan


def refresh_dev_samples(spark: SparkSession, listing: DataFrame, src_root: str, dst_root: str,
                        as_of: dt.date, days: int = 2, files_per_day: int = 2, prefix: str = "warehouse/") -> DataFrame:
    """Replace the samples under ``dst_root`` by copies of the chosen files, in the same day folders.

    The copies form a new version, which becomes current (``sinks.versions.current_version``) once all are there; files of
    earlier refreshes are no longer part of it.
    """
    chosen = sample_files(listing, as_of, days, files_per_day, prefix)
    version = f"{dst_root.rstrip('/')}/{new_version_name()}"
    copy_files(chosen.select("key", F.col("key").alias("target_key")), src_root, version).count()
    commit_version(spark, version)
    return chosen
