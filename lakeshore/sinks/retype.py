"""Rewrite Parquet files so that chosen columns are nullable strings."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lakeshore.executors import ship_by_value
from lakeshore.sinks.versions import commit_version, new_version_name
from lakeshore.sources.storage import arrow_filesystem, deal_files

ship_by_value(__name__)


def as_text(column: pa.ChunkedArray) -> pa.ChunkedArray:
    """The values as text; floating-point numbers keep their decimal point."""
    if pa.types.is_floating(column.type):
        return pa.chunked_array([pa.array([None if v is None else repr(v) for v in column.to_pylist()], pa.string())])
    return column.cast(pa.string())


def rewrite_file(source: str, target: str, columns: set[str]) -> int:
    """Write the Parquet file ``source`` to ``target`` row group by row group; return its number of rows."""
    import pyarrow.parquet as pq

    src, src_path = arrow_filesystem(source)
    dst, dst_path = arrow_filesystem(target)
    dst.create_dir(dst_path.rsplit("/", 1)[0], recursive=True)
    with src.open_input_file(src_path) as handle:
        file = pq.ParquetFile(handle)
        # Metadata of the old file would name the old types.
        schema = pa.schema([pa.field(f.name, pa.string()) if f.name in columns else f for f in file.schema_arrow])
        with pq.ParquetWriter(dst.open_output_stream(dst_path), schema) as writer:
            for group in range(file.num_row_groups):
                table = file.read_row_group(group)
                cells = [as_text(table[k]) if f.name in columns else table[k] for k, f in enumerate(schema)]
                writer.write_table(pa.Table.from_arrays(cells, schema=schema))
        return file.metadata.num_rows


def rewrite_with_string_columns(spark: SparkSession, paths: DataFrame, columns: Iterable[str], source_root: str, target: str) -> str:
    """Rewrite the files in column ``path`` with ``columns`` as text and return the new version's folder.

    Each file below ``source_root`` is written at the same place below the new version of ``target``, which becomes current
    once all are; column names, order and day folders stay, and the sources are not touched.  A repeated
    task writes the same file again.
    """
    version, wanted = f"{target.rstrip('/')}/{new_version_name()}", set(columns)
    base = source_root.rstrip("/") + "/"

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("path").to_pylist()
            if outside := [path for path in names if not path.startswith(base)]:
                raise ValueError(f"{outside[0]} is not below {base}")
            rows = [rewrite_file(path, f"{version}/{path[len(base):]}", wanted) for path in names]
            yield pa.RecordBatch.from_pydict({"path": names, "rows": pa.array(rows, pa.int64())})

    rewritten = deal_files(paths.select("path"), "path").mapInArrow(rewrite, "path string, rows long")
    if not rewritten.agg({"path": "count"}).first()[0]:
        raise ValueError("no files to rewrite")
    commit_version(spark, version)
    return version
