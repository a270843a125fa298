"""Keep a catalog table's schema and partitions in step with its files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ByteType, DataType, DoubleType, FloatType, IntegerType, LongType, ShortType, StringType, StructField, StructType

from lakeshore.sources.footers import distinct_schemas

WIDENING = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType)


def common_type(a: DataType, b: DataType) -> DataType:
    """The wider of two numeric types; text for any other two that differ."""
    if a == b:
        return a
    if isinstance(a, WIDENING) and isinstance(b, WIDENING):
        wider = max(a, b, key=lambda kind: WIDENING.index(type(kind)))
        # A float does not hold every whole number.
        return DoubleType() if isinstance(wider, FloatType) else wider
    return StringType()


def merge_schemas(schemas: Iterable[StructType]) -> StructType:
    """All columns of ``schemas``, in order of appearance, with a type that holds every file's values."""
    merged: dict[str, DataType] = {}
    for field in (field for schema in schemas for field in schema):
        merged[field.name] = common_type(merged.get(field.name, field.dataType), field.dataType)
    return StructType([StructField(name, kind) for name, kind in merged.items()])


def _create(spark: SparkSession, table: str, schema: StructType, partitions: StructType, path: str) -> None:
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*schema, *partitions])
    parts = f" PARTITIONED BY ({', '.join(f'`{f.name}`' for f in partitions)})" if len(partitions) else ""
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet{parts} LOCATION '{path}'")


def refresh_catalog_table(spark: SparkSession, table: str, path: str, partition_by: Iterable[str] = ()) -> DataFrame:
    """Bring the schema and partitions of ``table`` in line with all files under ``path``; return the changes.

    The schemas of all files are merged (``merge_schemas``), so files may disagree on a column's type.  New columns are
    'added' and changed types 'retyped' in the catalog.  Columns that no file has any more are reported as 'dropped' but stay.
    A table that does not exist is created with ``partition_by`` as text columns.  Files that hold another type than the catalog need
    ``sinks.retype`` before the column can be read.  Result: column, change, catalog_type, file_type.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(path)
    found = merge_schemas(distinct_schemas(listed.select("path")))
    rows: list[tuple[str, str, str | None, str | None]] = []
    if not spark.catalog.tableExists(table):
        partitions = StructType([StructField(name, StringType()) for name in partition_by])
        _create(spark, table, found, partitions, path)
        rows = [(f.name, "created", None, f.dataType.simpleString()) for f in found]
    else:
        keys = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
        current = {f.name: f for f in spark.table(table).schema}
        partitions = StructType([current.pop(name) for name in keys])
        files = {f.name: f.dataType.simpleString() for f in found}
        known = {name: f.dataType.simpleString() for name, f in current.items()}
        rows += [(name, "added", None, kind) for name, kind in files.items() if name not in known]
        rows += [(name, "retyped", known[name], kind) for name, kind in files.items() if known.get(name, kind) != kind]
        rows += [(name, "dropped", kind, None) for name, kind in known.items() if name not in files]
        if any(change != "dropped" for _, change, _, _ in rows):
            # Spark cannot change a column's type in place.  The table is external: its files stay.
            schema = StructType([found[name] if name in files else f for name, f in current.items()] + [f for f in found if f.name not in current])
            spark.sql(f"DROP TABLE {table}")
            _create(spark, table, schema, partitions, path)
    if len(partitions):
        spark.catalog.recoverPartitions(table)
    return spark.createDataFrame(rows, "column string, change string, catalog_type string, file_type string")
