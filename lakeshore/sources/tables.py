"""Lake tables stored as one Parquet dataset per name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(root, name))


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A table registered in the session catalog."""
    return spark.table(name)
