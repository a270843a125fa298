"""Round trips through the writers and readers on fresh scratch folders."""

from __future__ import annotations

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshore.sinks.catalog import merge_schemas, refresh_catalog_table
from lakeshore.sinks.files import copy_once, read_ledger
from lakeshore.sinks.loads import read_replaced, replace_keys
from lakeshore.sinks.retype import rewrite_with_string_columns
from lakeshore.sinks.versions import committed_versions, read_current, write_version
from lakeshore.sinks.writers import csv_report
from lakeshore.sources.documents import read_entity_documents, read_json_lines
from lakeshore.sources.footers import footer_schemas
from lakeshore.sources.listing import file_inventory
from lakeshore.sources.paged import FeedError, RecordedPagedFeed, _PagedReader, read_feed
from lakeshore.sources.sheets import SHEET_ORDER, read_sheet


def test_versions_replace_only_after_commit(spark, scratch):
    target = f"{scratch}/table"
    write_version(spark.range(3), target)
    write_version(spark.range(5), target)
    os.makedirs(f"{target}/version=99999999T999999999999-broken")
    assert read_current(spark, target).count() == 5
    assert len(committed_versions(spark, target)) == 2


def keyed(spark, rows, columns="v string"):
    return spark.createDataFrame(rows, f"board_id long, {columns}")


def test_a_load_replaces_the_keys_it_covers(spark, scratch):
    def state(name):
        return sorted(tuple(r) for r in read_replaced(spark, scratch, name, "board_id").fillna(-1).collect())

    boards = keyed(spark, [(1, ""), (2, ""), (3, ""), (None, "")])
    replace_keys({"a": keyed(spark, [(1, "a"), (2, "b"), (None, "n")]), "b": keyed(spark, [(1, "x"), (3, "y")])}, scratch, "board_id", boards)
    assert (state("a"), state("b")) == ([(-1, "n"), (1, "a"), (2, "b")], [(1, "x"), (3, "y")])
    # Board 1 has become empty in both tables, board 2 in the second, where it was before.
    replace_keys({"a": keyed(spark, [(2, "c")]), "b": keyed(spark, [])}, scratch, "board_id", boards.where("board_id <= 2"))
    assert (state("a"), state("b")) == ([(-1, "n"), (2, "c")], [(3, "y")])
    # The second table fails while it is written: neither changes.
    broken = keyed(spark, [(2, "z")]).withColumn("v", F.raise_error(F.lit("made up for the test")).cast("string"))
    with pytest.raises(Exception, match="made up for the test"):
        replace_keys({"a": keyed(spark, [(2, "d")]), "b": broken}, scratch, "board_id", boards)
    assert (state("a"), state("b")) == ([(-1, "n"), (2, "c")], [(3, "y")])
    replace_keys({"a": keyed(spark, [(3, "e", 5)], "v string, added int")}, scratch, "board_id", boards.where("board_id = 3"))
    assert state("a") == [(-1, "n", -1), (2, "c", -1), (3, "e", 5)]
    assert state("b") == [(3, "y")]


def test_everything_may_become_empty(spark, scratch):
    boards = keyed(spark, [(1, "")])
    replace_keys({"a": keyed(spark, [(1, "a")])}, scratch, "board_id", boards)
    replace_keys({"a": keyed(spark, [])}, scratch, "board_id", boards)
    assert read_replaced(spark, scratch, "a", "board_id").collect() == []
    with pytest.raises(FileNotFoundError):
        read_replaced(spark, f"{scratch}/elsewhere", "a", "board_id")


def test_csv_report_quotes_and_keeps_spaces(spark, scratch):
    df = spark.createDataFrame([("a, b", "", " x "), (None, 'q"q', "y")], "c1 string, c2 string, c3 string")
    csv_report(df, f"{scratch}/report")
    part = [n for n in os.listdir(f"{scratch}/report") if n.endswith(".csv")]
    assert len(part) == 1
    lines = open(f"{scratch}/report/{part[0]}").read().splitlines()
    assert lines == ["c1,c2,c3", '"a, b",, x ', ',"q""q",y']


def test_json_archive_and_entity_documents(spark, scratch):
    docs = spark.createDataFrame([(7, "S-1", 1), (8, "S-2", 2)], "id long, name string, board_id long")
    load = replace_keys({"raw": docs}, scratch, "board_id", docs, {"raw": "json"})
    back = read_json_lines(spark, f"{scratch}/raw/load={load}", docs.schema)
    assert sorted(r.name for r in back.collect()) == ["S-1", "S-2"]
    assert sorted(map(tuple, read_replaced(spark, scratch, "raw", "board_id", "json").collect())) == [(7, "S-1", 1), (8, "S-2", 2)]
    with open(f"{scratch}/board.json", "w") as fh:
        json.dump({"sprints": [{"id": 1, "name": "one"}, {"id": 2, "name": "two"}]}, fh, indent=2)
    rows = read_entity_documents(spark, f"{scratch}/board.json", "sprint", "id long, name string")
    assert [tuple(r) for r in rows.collect()] == [(1, "one"), (2, "two")]


def test_copy_once_records_and_skips(spark, scratch):
    src, dst, ledger = f"{scratch}/src", f"{scratch}/dst", f"{scratch}/ledger"
    os.makedirs(f"{src}/exports")
    for name in ("r_2024_03_01.csv", "r_2024_03_02.csv"):
        with open(f"{src}/exports/{name}", "w") as fh:
            fh.write("id\n1\n")
    plan = spark.createDataFrame([("exports/r_2024_03_01.csv", "year=2024/month=03/day=01/r_2024_03_01.csv"),
                                  ("exports/r_2024_03_02.csv", "year=2024/month=03/day=02/r_2024_03_02.csv")],
                                 "key string, target_key string")
    first = copy_once(spark, plan, src, dst, ledger)
    assert first.count() == 2
    assert open(f"{dst}/year=2024/month=03/day=01/r_2024_03_01.csv").read() == "id\n1\n"
    again = copy_once(spark, plan, src, dst, ledger)
    assert again.count() == 0
    assert read_ledger(spark, ledger).count() == 2


def _write_parquet(path, table):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(table, path)


def test_footers_and_retype_keep_spaces(spark, scratch):
    root = f"{scratch}/wh/rentals"
    _write_parquet(f"{root}/day=1/a.parquet", pa.table({"id": pa.array([1], pa.int64()),
                                                        "customer id": pa.array([5], pa.int32())}))
    _write_parquet(f"{root}/day=2/b.parquet", pa.table({"id": pa.array([2], pa.int64()),
                                                        "customer id": pa.array(["x"], pa.string())}))
    paths = spark.createDataFrame([(f"file://{root}/day=1/a.parquet",), (f"file://{root}/day=2/b.parquet",)],
                                  "path string")
    footers = {(r.key[-9:], r.column): r.type for r in footer_schemas(paths).collect()}
    assert footers[("a.parquet", "customer id")] == "int32"
    assert footers[("b.parquet", "customer id")] == "string"
    target = f"{scratch}/retyped"
    version = rewrite_with_string_columns(spark, paths, ["customer id"], f"file://{root}", target)
    assert sorted(os.listdir(f"{version}/day=1")) == ["a.parquet"]
    back = read_current(spark, target)
    assert dict(back.dtypes)["customer id"] == "string"
    assert sorted(r["customer id"] for r in back.collect()) == ["5", "x"]


def test_catalog_refresh_adds_and_reports(spark, scratch):
    path = f"{scratch}/tbl"
    spark.createDataFrame([(1, "a")], "id long, name string").write.parquet(f"{path}/day=1")
    spark.sql("DROP TABLE IF EXISTS lakeshore_refresh_test")
    created = refresh_catalog_table(spark, "lakeshore_refresh_test", path, partition_by=["day"])
    assert {r.change for r in created.collect()} == {"created"}
    spark.createDataFrame([(2, "b", 3.5)], "id long, name string, score double").write.parquet(f"{path}/day=2")
    report = {(r.column, r.change) for r in refresh_catalog_table(spark, "lakeshore_refresh_test", path).collect()}
    assert report == {("score", "added")}
    assert "score" in spark.table("lakeshore_refresh_test").columns
    assert spark.table("lakeshore_refresh_test").where("day = '2'").count() == 1
    # A column that changes from a number to text, in a day folder of its own, and files without the name.
    spark.createDataFrame([("x3", 4.5)], "id string, score double").write.parquet(f"{path}/day=3")
    report = {tuple(r) for r in refresh_catalog_table(spark, "lakeshore_refresh_test", path).collect()}
    assert report == {("id", "retyped", "bigint", "string")}
    assert dict(spark.table("lakeshore_refresh_test").dtypes) == {"id": "string", "name": "string", "score": "double", "day": "string"}
    assert spark.table("lakeshore_refresh_test").select("day").distinct().count() == 3
    assert refresh_catalog_table(spark, "lakeshore_refresh_test", path).count() == 0
    spark.sql("DROP TABLE IF EXISTS lakeshore_refresh_test")


def test_merged_types_hold_every_value():
    kinds = ["id int, n int, f float, t string", "n long, f long, t date", "n string, more array<int>"]
    merged = merge_schemas([StructType.fromDDL(kind) for kind in kinds])
    assert {f.name: f.dataType.simpleString() for f in merged} == {"id": "int", "n": "string", "f": "double", "t": "string", "more": "array<int>"}


def test_file_inventory_lists_relative_keys(spark, scratch):
    os.makedirs(f"{scratch}/landing/a")
    with open(f"{scratch}/landing/a/f1.csv", "w") as fh:
        fh.write("x")
    with open(f"{scratch}/landing/a/empty.csv", "w") as fh:
        pass
    got = {r.key: r.size for r in file_inventory(spark, scratch).collect()}
    assert got == {"landing/a/f1.csv": 1}


def test_read_sheet_keeps_order(spark, scratch):
    with open(f"{scratch}/sheet.csv", "w") as fh:
        fh.write("Area,Db,Role\nOps,DB1,r1\n,,\n,,r2\n")
    sheet = read_sheet(spark, f"{scratch}/sheet.csv", "Area string, Db string, Role string")
    rows = sheet.orderBy(*SHEET_ORDER).collect()
    assert [(r.Area, r.Role) for r in rows] == [("Ops", "r1"), (None, None), (None, "r2")]


class _FakeFeed:
    """A made-up feed: 25 records served in pages, short pages allowed."""

    def __init__(self, total=25, short_every=None, error_at=None):
        self.total, self.short_every, self.error_at, self.calls = total, short_every, error_at, []

    def fetch(self, shard, offset, limit):
        self.calls.append(offset)
        if offset == self.error_at:
            return {"error": "boom"}
        n = min(limit, self.total - offset)
        if self.short_every and n > 1:
            n -= 1
        return {"result": [{"i": i} for i in range(offset, offset + max(n, 0))]}


def test_paging_advances_by_rows_received():
    feed = _FakeFeed(short_every=True)
    reader = _PagedReader(feed, {"page_size": "10"})
    rows = list(reader.read(reader.partitions()[0]))
    assert [json.loads(r[3])["i"] for r in rows] == list(range(25))
    assert feed.calls[:3] == [0, 9, 18]
    with pytest.raises(FeedError):
        list(_PagedReader(_FakeFeed(error_at=10), {"page_size": "10"}).read(
            _PagedReader(_FakeFeed(), {"page_size": "10"}).partitions()[0]))


def test_paging_splits_known_totals():
    reader = _PagedReader(_FakeFeed(), {"page_size": "10", "totals": "25", "pages_per_partition": "1"})
    parts = reader.partitions()
    assert [(p.start, p.stop) for p in parts] == [(0, 10), (10, 20), (20, 25)]
    rows = [r for p in parts for r in reader.read(p)]
    assert sorted(json.loads(r[3])["i"] for r in rows) == list(range(25))


def test_recorded_feed_reads_in_parallel(spark, scratch):
    # Made-up recorded pages of 3 records each.
    for offset in (0, 3, 6):
        folder = f"{scratch}/pages/shard=s/offset={offset}"
        os.makedirs(folder)
        with open(f"{folder}/part-0.json", "w") as fh:
            for i in range(offset, min(offset + 3, 8)):
                fh.write(json.dumps({"n": i}) + "\n")
    raw = read_feed(spark, RecordedPagedFeed, path=f"{scratch}/pages", shards="s", page_size=3, totals=8,
                    pages_per_partition=1)
    assert raw.rdd.getNumPartitions() == 3
    got = sorted(r.n for r in raw.select(F.from_json("raw", "n int").alias("r")).select("r.n").collect())
    assert got == list(range(8))
    unbounded = read_feed(spark, RecordedPagedFeed, path=f"{scratch}/pages", shards="s", page_size=3)
    assert unbounded.count() == 8


def test_day_folders_read_only_the_window(spark, sf001, scratch):
    import datetime as dt

    from lakeshore.plans import prices
    from lakeshore.sources.folders import read_day_folders
    from lakeshore.sources.tables import read_table

    offers = read_table(spark, sf001, "offers")
    root = f"{scratch}/offers"
    (offers.withColumn("month", F.lpad(F.col("month").cast("string"), 2, "0"))
     .withColumn("day", F.lpad(F.col("day").cast("string"), 2, "0"))
     .write.partitionBy("year", "month", "day").parquet(root))
    window = read_day_folders(spark, root, dt.date(2026, 12, 3), days=16)
    assert window.count() == prices.recent_folders(offers, dt.date(2026, 12, 3), 16).count()
    import re
    days = {int(re.search(r"day=(\d+)", f).group(1)) for f in window.inputFiles()}
    assert days == set(range(18, 31))
    assert read_day_folders(spark, root, dt.date(2025, 1, 1), days=3) is None


def test_decode_json_rejects_missing_required_fields(spark):
    from lakeshore.sources.documents import decode_json

    # Made-up raw sprint documents, two of them broken on purpose.
    raw = spark.createDataFrame([('{"id": "7", "name": "S7", "extra": 1}',), ('{"id": "8"}',), ("not json",),
                                 ('{"name": "no id"}',)], "raw string")
    rows, rejects = decode_json(raw, "raw", "id string, name string", ["id", "name"], stamp={"board_id": 4101})
    assert [tuple(r) for r in rows.collect()] == [("7", "S7", 4101)]
    assert sorted(r.reason for r in rejects.collect()) == ["id", "name", "not_json"]


def test_paging_can_stop_on_error_payload():
    reader = _PagedReader(_FakeFeed(error_at=10), {"page_size": "10", "on_error": "stop"})
    rows = list(reader.read(reader.partitions()[0]))
    assert len(rows) == 10
