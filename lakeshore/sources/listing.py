"""File listings of a storage prefix as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_inventory(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """(key, size, modified_at) of every file under ``root``, keys relative to ``root``.

    Listed by the ``binaryFile`` source without reading contents, so the
    listing itself is distributed.  It skips empty files and names starting
    with '_' or '.'; where those matter (empty output or error markers), use
    a manifest table instead.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(root).select("path", "length", "modificationTime")
    prefix = root.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _escape(prefix.split("://")[-1].lstrip("/")), "")
    return files.select(rel.alias("key"), F.col("length").alias("size"),
                        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))


def _escape(text: str) -> str:
    special = set(r"\.^$|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in text)
