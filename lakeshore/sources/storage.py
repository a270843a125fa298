"""Open files of any store from inside tasks, and deal files to tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.executors import ship_by_value

# Partitions beyond this many would cost more to schedule than they spread.
MOST_TASKS = 10_000


def arrow_filesystem(uri: str):
    """The file system of ``uri`` and the path within it; Hadoop's names for S3 are understood."""
    import pyarrow.fs as pafs

    scheme, found, rest = uri.partition("://")
    return pafs.FileSystem.from_uri(f"s3://{rest}" if found and scheme in ("s3a", "s3n") else uri)


def deal_files(files: DataFrame, column: str) -> DataFrame:
    """``files`` with about one file per partition, so executors take the next file whenever they are free.

    A short list then does not end up in one task, and a large file holds up no other.
    """
    return files.repartition(max(1, min(files.count(), MOST_TASKS)), F.col(column))


ship_by_value(__name__)
