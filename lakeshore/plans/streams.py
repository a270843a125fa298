"""Streaming versions of the latest-row tables and of file ingestion.

Each job reads its table as a file stream, runs to the end of the
available input (``availableNow``) and returns the resulting table.  The
target table and checkpoint live under the shared folder; pass
``workspace`` to resume an earlier run from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions import offers as rules
from lakeshore.functions import times
from lakeshore.plans import issues, prices
from lakeshore.plans.files import pending_files
from lakeshore.session import fresh_dir
from lakeshore.sinks.versions import is_folder
from lakeshore.sources.tables import table_path
from lakeshore.streaming.landed import accumulated_listing, ingest_landed, ingested_files
from lakeshore.streaming.latest import (newest_first, parquet_stream, rank_struct, read_latest, smallest_first,
                                        start_latest_stream)

# Landed files that one trigger ingests.
LANDED_LIMIT = 1_000


def _stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None) -> DataFrame:
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return parquet_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    # Spark streams folders only, so a table that is one file is picked out of the folder around it.
    return parquet_stream(spark, root, schema, glob=f"{name}.parquet", max_files_per_trigger=max_files_per_trigger)


def _run_latest(stream: DataFrame, keys, rank, workspace: str) -> DataFrame:
    query = start_latest_stream(stream, keys, rank, f"{workspace}/table", f"{workspace}/checkpoint")
    query.awaitTermination()
    return read_latest(stream.sparkSession, f"{workspace}/table", keys)


def offer_rank() -> Column:
    """The offer order as a rank (smaller is better): latest scrape, latest shop time (a
    missing one last), lowest effective price (a missing one first), then the tie-break columns."""
    parts = [*newest_first(F.col("created_at"), nulls_first=True),
             *newest_first(F.col("shop_date_time")),
             *smallest_first(rules.effective_price_value())]
    for c in prices.TIE_BREAK_COLUMNS:
        parts += smallest_first(F.col(c))
    return rank_struct(parts)


def latest_offers_from_stream(stream: DataFrame, workspace: str) -> DataFrame:
    keyed = stream.withColumn("channel", rules.channel("shop_detail"))
    return _run_latest(keyed, prices.SEARCH_KEY, offer_rank(), workspace).select(*prices.OFFER_COLUMNS, "channel")


def issue_rank() -> Column:
    """Latest parsed update first (a value beats null), then key, summary and the longer changelog."""
    return rank_struct([*newest_first(times.parse_tracker_time("fields.updated")),
                        *smallest_first(F.col("key"), nulls_first=False),
                        *smallest_first(F.col("fields.summary"), nulls_first=False),
                        -issues.history_count()])


def latest_issues_from_stream(stream: DataFrame, workspace: str) -> DataFrame:
    table = _run_latest(stream, ["board_id", "id"], issue_rank(), workspace)
    return table.select("board_id", "id", "key", times.parse_tracker_time("fields.updated").alias("updated_at"),
                        F.col("fields.summary").alias("summary"))


def outage_rank() -> Column:
    """Most recently updated record first; begin, end and export text only break ties."""
    return rank_struct([*newest_first(times.parse_iso_seconds("sys_updated_on")),
                        *smallest_first(F.col("begin"), nulls_first=False),
                        *smallest_first(F.col("end"), nulls_first=False),
                        *smallest_first(F.col("u_custom_export_fields"), nulls_first=False)])


def latest_outages_from_stream(stream: DataFrame, workspace: str) -> DataFrame:
    return _run_latest(stream, ["number"], outage_rank(), workspace)


def offer_stream_latest(spark: SparkSession, root: str, workspace: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    return latest_offers_from_stream(_stream(spark, root, "offers", max_files_per_trigger),
                                     workspace or fresh_dir(spark, "offer_stream"))


def issue_document_stream_upsert(spark: SparkSession, root: str, workspace: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    return latest_issues_from_stream(_stream(spark, root, "issues", max_files_per_trigger),
                                     workspace or fresh_dir(spark, "issue_stream"))


def outage_stream_latest(spark: SparkSession, root: str, workspace: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    return latest_outages_from_stream(_stream(spark, root, "outages", max_files_per_trigger),
                                      workspace or fresh_dir(spark, "outage_stream"))


def ingest_landed_stream(stream: DataFrame, workspace: str, deny: Iterable[str] = (), limit: int = LANDED_LIMIT) -> DataFrame:
    """Ingest what has landed, at most ``limit`` files per trigger; the ingested files that still are pending.

    A file may get its output after it was ingested; it is then no longer pending.
    """
    spark = stream.sparkSession
    ingest_landed(stream, f"{workspace}/state", f"{workspace}/checkpoint", deny, limit=limit)
    pending = pending_files(accumulated_listing(spark, f"{workspace}/state", stream.schema), deny)
    return ingested_files(spark, f"{workspace}/state").drop("trigger").join(pending.select("key"), "key", "left_semi")


def landed_file_stream_ingest(spark: SparkSession, root: str, workspace: str | None = None, max_files_per_trigger: int | None = None,
                              deny: Iterable[str] = (), limit: int = LANDED_LIMIT) -> DataFrame:
    return ingest_landed_stream(_stream(spark, root, "landed_files", max_files_per_trigger),
                                workspace or fresh_dir(spark, "landed_stream"), deny, limit)
