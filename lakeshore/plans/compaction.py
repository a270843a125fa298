"""Which small files of the warehouse to merge."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.executors import ship_by_value
from lakeshore.plans.schemas import signature, warehouse_files
from lakeshore.sources.tables import read_table

TARGET_BYTES = 128 * 1024 * 1024

ship_by_value(__name__)


def compaction_plan(files: DataFrame, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Per file the merged file it goes to (named by its first file), how many files that merges and their bytes.

    Files of one folder with the same columns and types join the current merged file, in key order, until the next one would take
    it over ``target_bytes``.  The files of a folder stream through one task, which keeps only the current sum.
    """
    folder = F.regexp_extract("key", "^(.*)/", 1)
    rows = files.select(folder.alias("folder"), signature(F.col("footer")).alias("signature"), "key", "size")

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, target, held = None, None, 0
        for batch in batches:
            targets = []
            for *own, key, size in zip(*(batch.column(name).to_pylist() for name in ("folder", "signature", "key", "size")), strict=True):
                if own != group or held + size > target_bytes:
                    group, target, held = own, key, 0
                held += size
                targets.append(target)
            yield pa.RecordBatch.from_pydict({"key": batch.column("key"), "size": batch.column("size"), "target_key": targets})

    ordered = rows.repartition("folder", "signature").sortWithinPartitions("folder", "signature", "key")
    merged = Window.partitionBy("target_key")
    return ordered.mapInArrow(fill, "key string, size long, target_key string").select(
        "key", "target_key", F.count(F.lit(1)).over(merged).alias("files"), F.sum("size").over(merged).alias("bytes"))


def warehouse_file_compaction(spark: SparkSession, root: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """The merge plan of all warehouse tables; ``sinks.compact.merge_files`` carries it out."""
    return compaction_plan(warehouse_files(read_table(spark, root, "landed_files")), target_bytes)
