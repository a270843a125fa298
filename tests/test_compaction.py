"""Merging small files: the plan against filling files one by one, and a round trip of the rows."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakeshore.plans.compaction import compaction_plan
from lakeshore.plans.schemas import warehouse_files
from lakeshore.sinks import compact
from lakeshore.sinks.versions import committed_versions
from lakeshore.sources.tables import read_table


@pytest.mark.parametrize(("folder", "target_bytes"), [("sf0.01", 1 << 27), ("odd", 1 << 22), ("odd", 0)])
def test_plan_fills_files_in_key_order(spark, data_dir, folder, target_bytes):
    files = warehouse_files(read_table(spark, os.path.join(data_dir, folder), "landed_files"))
    want, current = {}, {}
    for r in sorted(files.collect(), key=lambda r: r.key.encode()):
        group = (r.key.rpartition("/")[0], tuple((c["column"], c["type"]) for c in r.footer))
        merged = current.get(group)
        if merged is None or merged["bytes"] + r.size > target_bytes:
            merged = current[group] = {"key": r.key, "files": 0, "bytes": 0}
        merged["files"] += 1
        merged["bytes"] += r.size
        want[r.key] = merged
    got = {r.key: (r.target_key, r.files, r.bytes) for r in compaction_plan(files, target_bytes).collect()}
    assert got == {key: (m["key"], m["files"], m["bytes"]) for key, m in want.items()}


def test_merged_files_hold_the_same_rows(spark, scratch):
    for k in range(7):
        os.makedirs(f"{scratch}/wh/t/day={k // 4}", exist_ok=True)
        pq.write_table(pa.table({"id": pa.array(range(10 * k, 10 * k + 3 * (k != 2))).cast("int64"), "a name": ["x"] * 3 * (k != 2)}), f"{scratch}/wh/t/day={k // 4}/p{k}.parquet")
    plan = spark.createDataFrame([(f"t/day={k // 4}/p{k}.parquet", f"t/day={k // 4}/p{k // 4 * 4}.parquet") for k in range(7)], "key string, target_key string")
    before = sorted(map(tuple, spark.read.parquet(f"{scratch}/wh/t").collect()))
    merged = compact.merge_files(spark, plan, f"file://{scratch}/wh", f"file://{scratch}/merged")
    assert {tuple(r) for r in merged.collect()} == {("t/day=0/p0.parquet", 4, 9), ("t/day=1/p4.parquet", 3, 9)}
    after = spark.read.parquet(f"{scratch}/merged/{committed_versions(spark, f'{scratch}/merged')[-1]}/t")
    assert sorted(map(tuple, after.collect())) == before
    # A source that cannot be read stops the run; the version before stays current.
    broken = plan.union(spark.createDataFrame([("t/day=1/missing.parquet", "t/day=1/p4.parquet")], plan.schema))
    with pytest.raises(Exception, match="missing.parquet"):
        compact.merge_files(spark, broken, f"file://{scratch}/wh", f"file://{scratch}/merged")
    assert len(committed_versions(spark, f"{scratch}/merged")) == 1
