"""Merge small Parquet files into few larger ones."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.executors import ship_by_value
from lakeshore.session import written_once
from lakeshore.sinks.versions import commit_version, new_version_name
from lakeshore.sources.storage import arrow_filesystem, deal_files

ship_by_value(__name__)


def merge_parquet(sources: list[str], target: str) -> int:
    """Write the rows of ``sources``, which have the same columns, to ``target`` one row group at a time.

    The number of rows written is read back and compared with that of the sources.
    """
    import pyarrow.parquet as pq

    filesystem, path = arrow_filesystem(target)
    filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
    writer, schema, expected = None, None, 0
    with filesystem.open_output_stream(path) as out:
        for source in sources:
            store, inner = arrow_filesystem(source)
            with store.open_input_file(inner) as handle:
                file = pq.ParquetFile(handle)
                if writer is None:
                    schema = file.schema_arrow.remove_metadata()
                    writer = pq.ParquetWriter(out, schema)
                for group in range(file.num_row_groups):
                    writer.write_table(file.read_row_group(group).cast(schema))
                expected += file.metadata.num_rows
        writer.close()
    with filesystem.open_input_file(path) as handle:
        written = pq.ParquetFile(handle).metadata.num_rows
    if written != expected:
        raise ValueError(f"{target} has {written} rows, its sources have {expected}")
    return written


def merge_files(spark: SparkSession, plan: DataFrame, source_root: str, target: str) -> DataFrame:
    """Write every merged file of ``plan`` (key, target_key; relative to ``source_root``) and return key, files and rows.

    The merged files form a new version of ``target``, in the same folders.  It replaces the one before only once all files are
    written and their rows counted, so a run that stops half-way changes nothing and can simply be started again.
    """
    version, base = f"{target.rstrip('/')}/{new_version_name()}", source_root.rstrip("/")
    groups = plan.groupBy("target_key").agg(F.sort_array(F.collect_list("key")).alias("keys"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, lists = batch.column("target_key").to_pylist(), batch.column("keys").to_pylist()
            rows = [merge_parquet([f"{base}/{key}" for key in keys], f"{version}/{name}") for name, keys in zip(names, lists, strict=True)]
            yield pa.RecordBatch.from_pydict({"key": names, "files": pa.array(map(len, lists), pa.int64()), "rows": pa.array(rows, pa.int64())})

    merged = written_once(deal_files(groups, "target_key").mapInArrow(merge, "key string, files long, rows long"), "merged-files")
    commit_version(spark, version)
    return merged
