"""Keep the latest row per key of a stream.

The stream is a streaming aggregation: per key, Spark's state store keeps
the best row seen so far (``min_by`` over a rank struct), so each
micro-batch costs the rows it brings, not the size of the table.  In update
mode every batch emits only the keys whose best row changed; those rows
are appended to a change log, one committed folder per batch (a replayed
batch finds its folder committed and writes nothing).  The current table is
the newest change per key, optionally folded into a snapshot by
``compact``.  Late rows are never dropped: there is no watermark, so a late
row simply competes by the rank.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshore.functions.times import ntz_literal
from lakeshore.operators.latest import first_per_key
from lakeshore.sinks.versions import committed_versions, current_version, write_version

BATCH_COLUMN = "_batch"


def micros(ts: Column) -> Column:
    """Microseconds since 1970 of a TIMESTAMP_NTZ, for ranking newest-first by negation."""
    return F.timestamp_diff("MICROSECOND", ntz_literal(dt.datetime(1970, 1, 1)), ts)


def newest_first(ts: Column, nulls_first: bool = False) -> list[Column]:
    """Rank parts (smaller is better) ordering a timestamp newest first."""
    flag = ts.isNotNull() if nulls_first else ts.isNull()
    return [flag, -micros(ts)]


def smallest_first(c: Column, nulls_first: bool = True) -> list[Column]:
    flag = c.isNotNull() if nulls_first else c.isNull()
    return [flag, c]


def rank_struct(parts: Sequence[Column]) -> Column:
    return F.struct(*[p.alias(f"r{i}") for i, p in enumerate(parts)])


def _numbered_folders(spark: SparkSession, root: str, prefix: str) -> list[tuple[int, str]]:
    """(number, path) of sub-folders named '<prefix>=<number>' that hold a committed version."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    if fs.exists(p):
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(f"{prefix}="):
                folder = status.getPath().toString()
                names = committed_versions(spark, folder)
                if names:
                    found.append((int(name.split("=", 1)[1]), f"{folder}/{names[0]}"))
    return sorted(found)


def start_latest_stream(stream: DataFrame, keys: Sequence[str], rank: Column, target: str, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = None,
                        compact_every: int | None = 100) -> StreamingQuery:
    """Keep the row with the smallest ``rank`` per key of ``stream``; changes go to ``target``/changes.

    Every ``compact_every`` batches the change log is folded into a snapshot,
    so reading the table never scans more than that many batches of changes.
    """
    spark = stream.sparkSession
    columns = stream.columns
    best = F.min_by(F.struct(*[F.col(c) for c in columns]), rank).alias("_best")
    latest = stream.groupBy(*keys).agg(best)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"{target}/changes/batch={batch_id:012d}"
        if current_version(spark, folder) is None:
            rows = batch.select("_best.*").withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
            write_version(rows, folder)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(spark, target, keys)

    writer = (latest.writeStream.outputMode("update").foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def read_latest(spark: SparkSession, target: str, keys: Sequence[str]) -> DataFrame:
    """The current table: the newest change per key, on top of the last snapshot."""
    snapshots = _numbered_folders(spark, f"{target}/snapshot", "upto")
    upto = snapshots[-1][0] if snapshots else -1
    paths = [snapshots[-1][1]] if snapshots else []
    paths += [path for batch_id, path in _numbered_folders(spark, f"{target}/changes", "batch") if batch_id > upto]
    if not paths:
        raise FileNotFoundError(f"no committed batch under {target}")
    return first_per_key(spark.read.parquet(*paths), keys, [F.col(BATCH_COLUMN).desc()]).drop(BATCH_COLUMN)


def compact(spark: SparkSession, target: str, keys: Sequence[str]) -> str:
    """Fold the change log into a new snapshot; later reads skip the folded batches."""
    batches = _numbered_folders(spark, f"{target}/changes", "batch")
    if not batches:
        raise FileNotFoundError(f"no committed batch under {target}")
    upto = batches[-1][0]
    snapshot = read_latest(spark, target, keys).withColumn(BATCH_COLUMN, F.lit(upto).cast("bigint"))
    return write_version(snapshot, f"{target}/snapshot/upto={upto:012d}")


def parquet_stream(spark: SparkSession, folder: str, schema, glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files under ``folder``."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
