"""Column names and types of Parquet files, read from their footers only."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshore.executors import ship_by_value
from lakeshore.sources.storage import arrow_filesystem, deal_files

FOOTER_SCHEMA = "key string, ordinal int, column string, type string"

ship_by_value(__name__)


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import pyarrow.parquet as pq

    for batch in batches:
        keys, ordinals, names, types = [], [], [], []
        for path in batch.column("path").to_pylist():
            fs, inner = arrow_filesystem(path)
            with fs.open_input_file(inner) as handle:
                schema = pq.read_schema(handle)
            for i, field in enumerate(schema):
                keys.append(path)
                ordinals.append(i)
                names.append(field.name)
                types.append(str(field.type))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.string()), pa.array(ordinals, pa.int32()), pa.array(names, pa.string()),
             pa.array(types, pa.string())], names=["key", "ordinal", "column", "type"])


def footer_schemas(paths: DataFrame) -> DataFrame:
    """(key, ordinal, column, type) for each Parquet file path in column ``path``.

    Runs on the executors over Arrow batches; each task opens only the
    footers of its own files, so listings of any size spread over the cluster.
    """
    return deal_files(paths.select("path"), "path").mapInArrow(_read_footers, FOOTER_SCHEMA)


def distinct_schemas(paths: DataFrame) -> list[StructType]:
    """The different schemas among the Parquet files in column ``path``, as Spark reads them.

    Only one path for each schema comes to Spark's driver.
    """
    column = F.struct("ordinal", "column", "type")
    files = footer_schemas(paths).groupBy("key").agg(F.array_sort(F.collect_list(column)).alias("columns"))
    examples = files.groupBy("columns").agg(F.min("key").alias("key")).orderBy("key").collect()
    return [paths.sparkSession.read.parquet(row["key"]).schema for row in examples]
