"""Header CSV sheets read with their row order kept as columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHEET_ORDER = ["_file", "_offset", "_row"]


def read_sheet(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A header CSV with columns ``_file``, ``_offset`` and ``_row`` that give the sheet order.

    Within a file split, rows keep their order in ``monotonically_increasing_id``;
    the split's start offset orders the splits of a file.
    """
    reader = spark.read.option("header", "true")
    reader = reader.schema(schema) if schema else reader.option("inferSchema", "true")
    df = reader.csv(path)
    return df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.file_block_start").alias("_offset"),
                     F.monotonically_increasing_id().alias("_row"))
