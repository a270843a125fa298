"""Divide a table into shards of bounded size by extendible hashing.

A directory maps the leading bits of a key's hash to a shard.  It starts as one
shard; only shards over the size limit are split on the next bit, so shards
have prefixes of different lengths and adding rows never moves those of a
shard that still fits.  All work is DataFrame operations on keys and sizes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.tables import corpus, numbered, staged
from lakeshore.operators.joins import broadcast_if_small

# Bits of the directory: those of the key's hash, then bits that part rows with equal keys.
KEY_BITS, BITS = 32, 62
# Bits looked at in one pass over the rows.
STEP = 8
SHARD_BYTES = 64 * 1024 * 1024


def assign_shards(rows: DataFrame, key: str, size: str, limit: int = SHARD_BYTES) -> DataFrame:
    """``rows`` with ``shard`` (its hash prefix as text of 0 and 1) and ``shard_bytes``.

    ``size`` names a column with the bytes of a row; null counts as 0.  No shard
    exceeds ``limit`` bytes, except that a row which alone is larger has a shard
    to itself.  Rows with one key stay together as long as they fit; a null key is
    a key like any other.
    """
    rows, names = numbered(rows)
    spread = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 64 - (BITS - KEY_BITS))
    bits = F.shiftleft(F.shiftrightunsigned(F.xxhash64(names[key]), 64 - KEY_BITS), BITS - KEY_BITS).bitwiseOR(spread)
    # Staged so that the bits that part equal keys are drawn once.
    keyed = staged(rows.select("*", bits.alias("_bits"),
                               F.coalesce(names[size], F.lit(0)).cast("long").alias("_bytes")), "shard-keys")
    placed = [keyed.where(F.col("_bytes") > limit).withColumn("_depth", F.lit(BITS)).withColumn("shard_bytes", F.col("_bytes"))]
    open_rows = keyed.where(F.col("_bytes") <= limit)
    for depth in range(0, BITS, STEP):
        width = min(STEP, BITS - depth)
        open_rows = open_rows.withColumn("_fine", F.shiftright("_bits", BITS - depth - width))
        directory = staged(_directory(open_rows, depth, width, limit), "shard-directory")
        found = open_rows.join(broadcast_if_small(directory), "_fine")
        placed.append(found.where("_depth is not null").drop("_fine"))
        if directory.where("_depth is null").isEmpty():
            break
        open_rows = found.where("_depth is null").drop("_fine", "_depth", "shard_bytes")
    prefix = F.substring(F.lpad(F.bin("_bits"), BITS, "0"), F.lit(1), F.col("_depth"))
    return reduce(DataFrame.unionByName, placed).select(
        *[F.col(new).alias(c) for c, new in names.items() if c not in ("shard", "shard_bytes")], prefix.alias("shard"), "shard_bytes")


def _directory(rows: DataFrame, depth: int, width: int, limit: int) -> DataFrame:
    """For each prefix of ``depth + width`` bits, the shortest prefix of it that fits, or null if none does."""
    sizes = rows.groupBy("_fine").agg(F.sum("_bytes").alias("_bytes"))
    levels = sizes.withColumn("_cut", F.explode(F.sequence(F.lit(0), F.lit(width)))).withColumn("_prefix", F.expr("shiftright(_fine, _cut)"))
    totals = levels.groupBy("_cut", "_prefix").agg(F.sum("_bytes").alias("total"))
    last = depth + width == BITS
    fits = (F.col("total") <= limit) | F.lit(last) & (F.col("_cut") == 0)
    best = F.max(F.when(fits, F.struct("_cut", "total")))
    return levels.join(totals, ["_cut", "_prefix"]).groupBy("_fine").agg(best.alias("best")).select(
        "_fine", (F.lit(depth + width) - F.col("best._cut")).alias("_depth"), F.col("best.total").alias("shard_bytes"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard under ``path``, which must not exist; each shard is one task's work."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, by the bytes of its text."""
    docs = corpus(spark, root, "documents").select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"))
    return assign_shards(docs, "doc_id", "n_bytes")
