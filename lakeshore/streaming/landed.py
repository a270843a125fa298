"""Ingest landed input files as their listing streams in, a limited number at a time.

Two streams share the work.  The first finds files to ingest.  A file can only
become pending when it lands, or when its stem gets its first error marker; an
output, or the first error marker anywhere, only ever removes files from the
pending set.  So each micro-batch looks at the stems it touches and nothing else:

- the batch's listing rows are appended to the accumulated listing,
  partitioned by a hash bucket of the stem (one committed folder per batch,
  so a replayed batch is written once);
- a marker records that the error area is no longer empty;
- the touched stems' rows are read back from their buckets only, their
  pending files computed with the global error flag, and files found
  before dropped;
- the remaining files are queued, at most ``limit`` to a queue file.

The second stream reads the queue one file per trigger, hands its rows to
``ingest`` and records them.  Its checkpoint remembers which queue files are
done, so after a stop it goes on where it was; only the trigger that was running
is handed over again (the callback must be idempotent per key).

Outputs are matched by stem, so a file re-delivered under another key is
recognised.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from lakeshore.functions.paths import file_stem
from lakeshore.plans.files import Areas, pending_files
from lakeshore.sinks.versions import committed_versions, current_version, path_exists, write_version

BUCKETS = 64
FILE_SCHEMA = "key string, size bigint, modified_at timestamp_ntz, stem string"


def stem_bucket(stem: Column, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(stem), F.lit(buckets)).cast("int")


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:012d}"


def _committed_batches(spark: SparkSession, root: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    paths = []
    if fs.exists(p):
        for status in fs.listStatus(p):
            if status.isDirectory() and status.getPath().getName().startswith("batch="):
                folder = status.getPath().toString()
                names = committed_versions(spark, folder)
                if names:
                    paths.append(f"{folder}/{names[0]}")
    return sorted(paths)


def _bucket_folders(spark: SparkSession, version_path: str) -> dict[int, str]:
    """The 'bucket=N' sub-folders of one committed batch."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(version_path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("bucket="):
            found[int(name.split("=", 1)[1])] = status.getPath().toString()
    return found


def _read_batches(spark: SparkSession, root: str, schema: StructType | str,
                  buckets: list[int] | None = None) -> DataFrame:
    """Rows of the committed batches under ``root``; with ``buckets``, only those bucket folders
    are read (one listing call per batch, no scan of other buckets)."""
    wanted = None if buckets is None else set(buckets)
    leaves = [path for version in _committed_batches(spark, root)
              for bucket, path in _bucket_folders(spark, version).items() if wanted is None or bucket in wanted]
    if not leaves:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*leaves)


def accumulated_listing(spark: SparkSession, state: str, schema) -> DataFrame:
    """Every listing row seen so far."""
    return _read_batches(spark, f"{state}/listing", schema)


def found_files(spark: SparkSession, state: str, buckets: list[int] | None = None) -> DataFrame:
    """Every file queued for ingestion so far."""
    return _read_batches(spark, f"{state}/found", FILE_SCHEMA, buckets)


def ingested_files(spark: SparkSession, state: str) -> DataFrame:
    """Every file handed to ingestion so far, with the trigger that handed it."""
    done = _committed_batches(spark, f"{state}/ingested")
    schema = f"{FILE_SCHEMA}, trigger bigint"
    return spark.read.schema(schema).parquet(*done) if done else spark.createDataFrame([], schema)


def start_finding(stream: DataFrame, state: str, checkpoint: str, deny: Iterable[str] = (), limit: int = 10,
                  available_now: bool = True, areas: Areas | None = None) -> StreamingQuery:
    """Start the stream that queues newly pending files of the listing ``stream``."""
    spark = stream.sparkSession
    schema = stream.schema
    deny = list(deny)
    a = areas or Areas()
    marker = f"{state}/errors_seen"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        listing_folder = _batch_folder(f"{state}/listing", batch_id)
        if current_version(spark, listing_folder) is None:
            write_version(batch.withColumn("bucket", stem_bucket(file_stem("key"))), listing_folder,
                          partition_by=["bucket"], spread=False)
        written = spark.read.parquet(current_version(spark, listing_folder))
        errors_exist = current_version(spark, marker) is not None
        if not errors_exist and not written.where(F.col("key").startswith(a.error_prefix)).isEmpty():
            write_version(spark.range(1), marker)
            errors_exist = True
        found_folder = _batch_folder(f"{state}/found", batch_id)
        if current_version(spark, found_folder) is not None:
            return
        queue_folder = _batch_folder(f"{state}/queue", batch_id)
        if current_version(spark, queue_folder) is None:
            touched = (written.where(F.col("key").startswith(a.input_prefix) | F.col("key").startswith(a.error_prefix))
                       .select(file_stem("key").alias("stem"), "bucket").distinct())
            buckets = sorted(r.bucket for r in touched.select("bucket").distinct().collect())
            rows = _read_batches(spark, f"{state}/listing", schema, buckets)
            rows = rows.join(touched.select("stem"), file_stem("key") == F.col("stem"), "left_semi")
            pending = pending_files(rows, deny, a, errors_exist=F.lit(errors_exist))
            fresh = pending.join(found_files(spark, state, buckets).select("key"), "key", "left_anti")
            write_version(fresh.orderBy("key"), queue_folder, max_rows_per_file=limit)
        queued = spark.read.schema(FILE_SCHEMA).parquet(current_version(spark, queue_folder))
        write_version(queued.withColumn("bucket", stem_bucket(F.col("stem"))), found_folder, partition_by=["bucket"], spread=False)

    return _start(stream, each_batch, checkpoint, available_now)


def start_ingesting(spark: SparkSession, state: str, checkpoint: str, ingest: Callable[[DataFrame], None] | None = None,
                    available_now: bool = True) -> StreamingQuery:
    """Start the stream that hands queued files to ``ingest``, one queue file per trigger.

    It reads the queue's committed folders, so let it run while ``start_finding`` does not.
    """
    queue = (spark.readStream.schema(FILE_SCHEMA).option("maxFilesPerTrigger", "1").option("recursiveFileLookup", "true")
             .parquet(f"{state}/queue").withColumn("_file", F.col("_metadata.file_path")))

    def each_batch(batch: DataFrame, trigger: int) -> None:
        done_folder = _batch_folder(f"{state}/ingested", trigger)
        source = batch.select("_file").first()
        if source is None or current_version(spark, done_folder) is not None:
            return
        # A write that failed half-way may have left files beside those of the committed one.
        version = source["_file"].rsplit("/", 1)[0]
        if committed_versions(spark, version.rsplit("/", 1)[0])[:1] != [version.rsplit("/", 1)[1]]:
            return
        files = batch.drop("_file")
        if ingest is not None:
            ingest(files)
        write_version(files.withColumn("trigger", F.lit(trigger).cast("bigint")), done_folder)

    return _start(queue, each_batch, checkpoint, available_now)


def _start(stream: DataFrame, each_batch: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_landed(stream: DataFrame, state: str, checkpoint: str, deny: Iterable[str] = (),
                  ingest: Callable[[DataFrame], None] | None = None, limit: int = 10, areas: Areas | None = None) -> None:
    """Find and ingest everything that has landed by now, at most ``limit`` files per trigger."""
    spark = stream.sparkSession
    start_finding(stream, state, f"{checkpoint}/finding", deny, limit, areas=areas).awaitTermination()
    if path_exists(spark, f"{state}/queue"):
        start_ingesting(spark, state, f"{checkpoint}/ingesting", ingest).awaitTermination()
