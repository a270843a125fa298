"""Reading corpus tables, mapping Arrow batches and staging intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeshore.executors import ship_by_value
from lakeshore.session import fresh_dir

# Rows are handed to Python functions in slices of about this many bytes, so
# a batch of very long texts does not multiply in memory.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
SLICE_BYTES = 4 * 1024 * 1024
SPARK_BITMAP = 32_768  # bits in each bitmap of Spark's bitmap functions
# Bitmaps reach the driver in this many parts, one after the other, so it never holds copies of a whole one.
BITMAP_PARTS = 32


def corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor repeats only the reads, and every
    later use sees the same rows.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces of about ``size`` bytes (one row at least)."""
    rows = max(1, batch.num_rows * size // max(batch.nbytes, 1))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def limit_batches(spark: SparkSession) -> None:
    """Hand rows to Python 1,000 at a time, unless the session already sets another number than the default.

    Whole texts make batches of the default 10,000 rows large, in the JVM's buffers as well as in Python.
    """
    if spark.conf.get(BATCH_ROWS, "10000") == "10000":
        spark.conf.set(BATCH_ROWS, "1000")


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``function`` to Arrow batches of ``df``; it returns the columns of ``schema`` as a dict.

    For work that keeps state across a whole partition use ``mapInArrow`` itself.
    """

    types = arrow_schema(schema)
    limit_batches(df.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                yield pa.RecordBatch.from_pydict(function(piece), schema=types)
        # Python processes outlive their tasks, and would keep this memory beside that of the next one.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def hashed_slots(values: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of ``bits`` places with those set that the hashes in ``values`` (one long column) fall on.

    Its size does not grow with the data; the fuller it is, the more other hashes fall on a set place.
    """
    slot = F.pmod(F.col(values.columns[0]), F.lit(bits)) + 1
    places = values.select(F.bitmap_bucket_number(slot).alias("part"), F.bitmap_bit_position(slot).alias("place"))
    # Places are smaller to shuffle than every task's own, mostly empty bitmaps.
    parts = places.repartition(BITMAP_PARTS, "part").groupBy("part").agg(F.bitmap_construct_agg("place").alias("bits"))
    bitmap = np.zeros((-(-bits // SPARK_BITMAP), SPARK_BITMAP // 8), np.uint8)
    for row in parts.toLocalIterator():
        bitmap[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.ravel()


def on_slots(bitmap: np.ndarray, values: np.ndarray, bits: int) -> np.ndarray:
    """Which of the hashes in ``values`` fall on a set place of ``hashed_slots``."""
    slot = values % bits
    return (bitmap[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def slot_filter(values: DataFrame, bits: int) -> Callable[[np.ndarray], np.ndarray]:
    """A test, for use in tasks, of which hashes fall on a set place of ``hashed_slots``.

    The bitmap travels compressed, so one that is mostly empty takes little disk and network.
    """
    packed = pa.compress(hashed_slots(values, bits), "zstd", asbytes=True)
    shared, opened = values.sparkSession.sparkContext.broadcast(packed), []

    def holds(found: np.ndarray) -> np.ndarray:
        if not opened:
            opened.append(np.frombuffer(pa.decompress(shared.value, bits // 8, "zstd"), np.uint8))
        return on_slots(opened[0], found, bits)

    return holds


def numbered(df: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with columns renamed by number, so that none clashes with those an operator adds, and each one's new name.

    Columns in ``keep`` keep their names.
    """
    names = {c: c if c in keep else f"column_{k}" for k, c in enumerate(df.columns)}
    return df.toDF(*names.values()), names


def summed(df: DataFrame, count: Callable[[pa.RecordBatch, np.ndarray], None], length: int, chunks: int = 64) -> np.ndarray:
    """The sum over all tasks of a count array of fixed ``length``, which ``count`` updates batch by batch.

    A count of one task stays below 2^32.  Each task sends one array, in pieces, and the pieces are added up in
    parallel; only the total comes to the driver.
    """
    limit_batches(df.sparkSession)
    width = -(-length // chunks)
    types = arrow_schema("chunk int, counts binary")

    def local(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(chunks * width, np.int64)
        for batch in batches:
            for piece in slices(batch):
                count(piece, total)
        parts = [part.astype(np.uint32).tobytes() for part in np.split(total, chunks)]
        yield pa.RecordBatch.from_pydict({"chunk": range(chunks), "counts": parts}, schema=types)

    def add(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in tables:
            for chunk, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts"), strict=True):
                totals[chunk] = totals.get(chunk, np.zeros(width, np.int64)) + np.frombuffer(counts.as_buffer(), np.uint32)
        if totals:
            parts = [total.tobytes() for total in totals.values()]
            yield pa.RecordBatch.from_pydict({"chunk": list(totals), "counts": parts}, schema=types)

    ddl = "chunk int, counts binary"
    total = np.zeros((chunks, width), np.int64)
    for row in df.mapInArrow(local, ddl).repartition(chunks, "chunk").mapInArrow(add, ddl).collect():
        total[row["chunk"]] += np.frombuffer(row["counts"], np.int64)
    return total.ravel()[:length]


ship_by_value(__name__)
