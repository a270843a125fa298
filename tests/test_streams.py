"""Streams over split inputs, with small triggers and a restart, end at the batch result."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import files, issues, prices, streams
from lakeshore.plans.files import pending_files
from lakeshore.sources.tables import read_table
from lakeshore.streaming.landed import ingest_landed, ingested_files
from lakeshore.streaming.latest import parquet_stream


def split_into_files(df, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` Parquet files, one sub-folder each, so they can land one at a time."""
    tagged = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    tagged.write.partitionBy("_part").parquet(f"{folder}/all")
    return sorted(os.path.join(f"{folder}/all", d) for d in os.listdir(f"{folder}/all") if d.startswith("_part="))


def land(paths: list[str], inbox: str) -> None:
    """Move the data files of ``paths`` into ``inbox`` (one rename per file, like a landing)."""
    os.makedirs(inbox, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.rename(os.path.join(p, name), os.path.join(inbox, f"{os.path.basename(p)}-{name}"))


def rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def run_in_two_goes(spark, source, scratch, parts, build):
    paths = split_into_files(source, f"{scratch}/split", parts)
    inbox, workspace = f"{scratch}/inbox", f"{scratch}/work"
    land(paths[: parts // 2], inbox)
    build(parquet_stream(spark, inbox, source.schema, max_files_per_trigger=2), workspace)
    land(paths[parts // 2:], inbox)
    return build(parquet_stream(spark, inbox, source.schema, max_files_per_trigger=2), workspace)


def test_offer_stream_resumes_to_batch_result(spark, sf001, scratch):
    offers = read_table(spark, sf001, "offers")
    got = run_in_two_goes(spark, offers, scratch, 6, streams.latest_offers_from_stream)
    want = prices.latest_offers(offers)
    cols = prices.OFFER_COLUMNS + ["channel"]
    assert rows(got, cols) == rows(want, cols)


def test_issue_stream_keeps_latest_document(spark, sf001, scratch):
    docs = read_table(spark, sf001, "issues")
    got = run_in_two_goes(spark, docs, scratch, 5, streams.latest_issues_from_stream)
    want = issues.issue_latest_documents(spark, sf001)
    cols = ["board_id", "id", "key", "updated_at", "summary"]
    assert rows(got, cols) == rows(want, cols)


def test_outage_stream_keeps_latest_record(spark, sf001, scratch):
    outages = read_table(spark, sf001, "outages")
    got = run_in_two_goes(spark, outages, scratch, 4, streams.latest_outages_from_stream)
    assert got.count() == outages.select("number").distinct().count()
    newest = outages.groupBy("number").agg(F.max("sys_updated_on").alias("m"))
    joined = got.join(newest, "number")
    assert joined.where(F.col("sys_updated_on") != F.col("m")).count() == 0


def test_issue_stream_reads_a_table_of_many_files(spark, sf001, scratch):
    read_table(spark, sf001, "issues").repartition(3).write.parquet(f"{scratch}/issues.parquet")
    got = streams.issue_document_stream_upsert(spark, scratch, max_files_per_trigger=2)
    assert rows(got, got.columns) == rows(issues.issue_latest_documents(spark, sf001), got.columns)


def test_offer_stream_reads_a_table_in_day_folders(spark, sf001, scratch):
    offers = read_table(spark, sf001, "offers")
    offers.repartition("day").write.partitionBy("year", "month", "day").parquet(f"{scratch}/offers.parquet")
    got = streams.offer_stream_latest(spark, scratch)
    want = prices.latest_offers(offers)
    assert rows(got, got.columns) == rows(want, got.columns)


def test_outage_and_landed_file_streams_read_tables_of_many_files(spark, sf001, scratch):
    outages, listing = read_table(spark, sf001, "outages"), read_table(spark, sf001, "landed_files")
    outages.repartition(3).write.parquet(f"{scratch}/outages.parquet")
    listing.repartition(3).write.parquet(f"{scratch}/landed_files.parquet")
    newest = outages.groupBy("number").agg(F.max("sys_updated_on").alias("sys_updated_on"))
    assert rows(streams.outage_stream_latest(spark, scratch), newest.columns) == rows(newest, newest.columns)
    got = streams.landed_file_stream_ingest(spark, scratch)
    assert rows(got, ["key"]) == rows(files.pending_files(listing), ["key"]) and got.count()


def test_landed_stream_ingests_each_pending_file_once(spark, sf001, scratch):
    listing = read_table(spark, sf001, "landed_files")
    got = run_in_two_goes(spark, listing, scratch, 6, streams.ingest_landed_stream)
    want = files.pending_files(listing)
    cols = ["key", "size", "modified_at", "stem"]
    assert rows(got, cols) == rows(want, cols)
    ingested = ingested_files(spark, f"{scratch}/work/state")
    assert max(r["count"] for r in ingested.groupBy("trigger").count().collect()) <= streams.LANDED_LIMIT
    assert ingested.count() == ingested.select("key").distinct().count()
    stems_now = pending_files(listing).select("key")
    assert ingested.join(stems_now, "key").count() == stems_now.count()


def test_a_trigger_takes_a_limited_number_of_files_and_resumes(spark, scratch):
    # A made-up listing: 23 inputs, of which two have an output and one is empty.
    keys = [(f"landing/s/f{k:02d}_timestamp=1.csv", int(k != 7)) for k in range(23)] + [("processed/s/f03_timestamp=1-a.json", 1), ("processed/s/f04_timestamp=1-a.json", 1)]
    listing = spark.createDataFrame([(key, size, dt.datetime(2026, 11, 1)) for key, size in keys], "key string, size long, modified_at timestamp_ntz")
    listing.write.parquet(f"{scratch}/inbox")
    taken = []

    def ingest(files):
        taken.append(sorted(r.key for r in files.collect()))
        if len(taken) == 3:
            raise RuntimeError("made up for the test")

    def run():
        ingest_landed(parquet_stream(spark, f"{scratch}/inbox", listing.schema), f"{scratch}/state", f"{scratch}/checkpoint", ingest=ingest, limit=6)

    with pytest.raises(Exception, match="made up for the test"):
        run()
    run()
    run()
    want = sorted(r.key for r in files.pending_files(listing).collect())
    assert max(map(len, taken)) == 6 and taken[2] == taken[3]
    assert sorted(key for keys in taken[:2] + taken[3:] for key in keys) == want
    assert ingested_files(spark, f"{scratch}/state").count() == 20


def test_compaction_keeps_the_table(spark, sf001, scratch):
    from lakeshore.streaming.latest import compact, read_latest

    outages = read_table(spark, sf001, "outages")
    got = run_in_two_goes(spark, outages, scratch, 4, streams.latest_outages_from_stream)
    before = rows(got, outages.columns)
    compact(spark, f"{scratch}/work/table", ["number"])
    assert rows(read_latest(spark, f"{scratch}/work/table", ["number"]), outages.columns) == before


def test_stream_compacts_as_it_goes(spark, sf001, scratch):
    from lakeshore.streaming.latest import read_latest, start_latest_stream

    outages = read_table(spark, sf001, "outages")
    paths = split_into_files(outages, f"{scratch}/split", 4)
    land(paths, f"{scratch}/inbox")
    stream = parquet_stream(spark, f"{scratch}/inbox", outages.schema, max_files_per_trigger=1)
    query = start_latest_stream(stream, ["number"], streams.outage_rank(), f"{scratch}/table", f"{scratch}/cp",
                                compact_every=2)
    query.awaitTermination()
    assert os.path.isdir(f"{scratch}/table/snapshot")
    got = read_latest(spark, f"{scratch}/table", ["number"])
    assert rows(got, outages.columns) == rows(streams.latest_outages_from_stream(
        parquet_stream(spark, f"{scratch}/inbox", outages.schema), f"{scratch}/again"), outages.columns)
