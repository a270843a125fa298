"""Replace a table only after its new data is fully written.

A table folder holds one sub-folder per load, named so that names sort by
load time.  A load becomes the current version only once Spark's job
commit has written its ``_SUCCESS`` marker, so a failed run leaves the
previous version in place and readers never see a half-written table.
Nothing is deleted; old versions can be expired by a retention job.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def new_version_name() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, target: str) -> list[str]:
    """Committed version folders of ``target``, oldest first."""
    fs, p = _fs(spark, target)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                names.append(name)
    return sorted(names)


def current_version(spark: SparkSession, target: str) -> str | None:
    names = committed_versions(spark, target)
    return f"{target.rstrip('/')}/{names[-1]}" if names else None


def spread_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group rows by ``keys`` for a partitioned write without giving a hot key to one task.

    Range partitioning on the keys plus a hash of the whole row keeps each
    task to few key folders, while a key holding a large share of the rows
    is split over as many tasks as its share needs.
    """
    hashable = [F.col(f"`{name}`") for name, kind in df.dtypes if not kind.startswith(("map", "variant"))]
    return df.repartitionByRange(*[F.col(k) for k in keys], F.xxhash64(*hashable))


def write_version(df: DataFrame, target: str, partition_by: Sequence[str] = (), fmt: str = "parquet",
                  spread: bool = True, max_rows_per_file: int | None = None) -> str:
    """Write ``df`` as a new version of ``target`` and return its folder.

    With ``partition_by``, rows are first grouped by ``spread_by_keys`` so each
    task writes few folders and no task gets a whole hot key; ``spread=False``
    is for callers whose rows are grouped already.
    """
    path = f"{target.rstrip('/')}/{new_version_name()}"
    writer_df = spread_by_keys(df, partition_by) if partition_by and spread else df
    writer = writer_df.write.mode("errorifexists").format(fmt)
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def commit_version(spark: SparkSession, path: str) -> None:
    """Mark a version that tasks wrote on their own as complete."""
    fs, marker = _fs(spark, f"{path}/_SUCCESS")
    fs.create(marker).close()


def read_current(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """The current version of ``target``; fails when none has been committed."""
    path = current_version(spark, target)
    if path is None:
        raise FileNotFoundError(f"no committed version under {target}")
    return spark.read.format(fmt).load(path)
