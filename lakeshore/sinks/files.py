"""File copies run on the executors, and their ledgers."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.executors import ship_by_value
from lakeshore.sinks.versions import committed_versions, write_version
from lakeshore.sources.storage import arrow_filesystem, deal_files

COPY_RESULT_SCHEMA = "key string, target_key string, bytes bigint"

ship_by_value(__name__)


def _copier(src_root: str, dst_root: str):
    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        src_fs, src_base = arrow_filesystem(src_root)
        dst_fs, dst_base = arrow_filesystem(dst_root)
        for pdf in batches:
            sizes = []
            for key, target_key in zip(pdf["key"], pdf["target_key"]):
                src = f"{src_base.rstrip('/')}/{key}"
                dst = f"{dst_base.rstrip('/')}/{target_key}"
                dst_fs.create_dir(dst.rsplit("/", 1)[0], recursive=True)
                with src_fs.open_input_stream(src) as r, dst_fs.open_output_stream(dst) as w:
                    n = 0
                    while True:
                        chunk = r.read(1 << 20)
                        if not chunk:
                            break
                        w.write(chunk)
                        n += len(chunk)
                sizes.append(n)
            yield pd.DataFrame({"key": pdf["key"], "target_key": pdf["target_key"], "bytes": sizes})
    return copy


def copy_files(plan: DataFrame, src_root: str, dst_root: str) -> DataFrame:
    """Copy ``key`` under ``src_root`` to ``target_key`` under ``dst_root``, spread over tasks.

    Returns one row per copied file; a failed copy fails its task (and,
    after retries, the job), it is never skipped silently.
    """
    return deal_files(plan.select("key", "target_key"), "key").mapInPandas(_copier(src_root, dst_root), COPY_RESULT_SCHEMA)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame | None:
    names = committed_versions(spark, ledger)
    if not names:
        return None
    return spark.read.parquet(*[f"{ledger.rstrip('/')}/{n}" for n in names])


def copy_once(spark: SparkSession, plan: DataFrame, src_root: str, dst_root: str, ledger: str) -> DataFrame:
    """Copy the plan's files that the ledger does not list yet, then record them in the ledger.

    Reruns skip files already recorded; each run adds one ledger version
    only after its copies have succeeded.
    """
    done = read_ledger(spark, ledger)
    todo = plan if done is None else plan.join(done.select("key"), "key", "left_anti")
    copied = copy_files(todo, src_root, dst_root).withColumn("copied_at", F.localtimestamp())
    path = write_version(copied, ledger)
    return spark.read.parquet(path)
