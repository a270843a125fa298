"""Jobs that write: the issue mart load, table publishing, reports, dispatch, drain and refiling."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import files, issues, prices, reports, services
from lakeshore.sinks.loads import current_loads
from lakeshore.sinks.versions import committed_versions, current_version, read_current
from lakeshore.sources.tables import read_table


def multiset(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_issue_mart_load_and_board_rerun(spark, sf001, scratch):
    target = f"{scratch}/mart"
    first = issues.load_issue_mart(spark, sf001, target)
    want = issues.issue_mart_issues(spark, sf001)
    got = issues.read_mart_table(spark, target, "issues")
    assert multiset(got, issues.ISSUE_COLUMNS) == multiset(want, issues.ISSUE_COLUMNS)
    assert issues.read_mart_table(spark, target, "raw/issues").count() == issues.issue_scope(spark, sf001).count()
    second = issues.load_issue_mart(spark, sf001, target, board_ids=[4101])
    loads = {r.board_id: r.load for r in current_loads(spark, target, "board_id").collect()}
    assert loads == {board: second if board == 4101 else first for board in loads} and len(loads) > 1
    assert multiset(issues.read_mart_table(spark, target, "issues"), issues.ISSUE_COLUMNS) == multiset(
        want, issues.ISSUE_COLUMNS)


def test_price_table_publish_and_monitored_per_country(spark, sf001, scratch):
    daily = f"{scratch}/daily"
    prices.publish_daily_price_table(spark, sf001, daily)
    written = read_current(spark, daily)
    assert written.columns == prices.PRICE_TABLE_COLUMNS
    monitored_path = prices.publish_monitored_prices(spark, daily, read_table(spark, sf001, "monitor_lists"),
                                                     f"{scratch}/monitored")
    folders = [d for d in os.listdir(monitored_path) if d.startswith("country=")]
    assert folders
    back = spark.read.parquet(monitored_path)
    cols = [c for c in prices.PRICE_TABLE_COLUMNS if c not in ("country", "loaded_at")]
    want = prices.monitored_prices(written, read_table(spark, sf001, "monitor_lists"))
    assert multiset(back, cols) == multiset(want, cols)


def test_service_tables_publish_with_quarantine(spark, data_dir, scratch):
    odd = os.path.join(data_dir, "odd")
    path = services.publish_availability_table(spark, odd, f"{scratch}/avail", f"{scratch}/avail_bad")
    assert spark.read.parquet(path).count() == services.availability_table_refresh(spark, odd).count()
    out = services.publish_outage_table(spark, odd, f"{scratch}/outages", f"{scratch}/outages_bad")
    assert spark.read.parquet(out).count() == services.outage_table_refresh(spark, odd).count()
    bad = read_current(spark, f"{scratch}/outages_bad")
    assert bad.count() > 0 and set(r.reason for r in bad.select("reason").collect()) <= {
        "empty", "malformed", "not_object", "missing_key", "begin", "end"}
    assert len(committed_versions(spark, f"{scratch}/avail")) == 1


def test_duration_report_csv(spark, sf001, scratch):
    daily = reports.publish_duration_report(spark, sf001, f"{scratch}/report")
    part = [n for n in os.listdir(f"{scratch}/report") if n.endswith(".csv")]
    header = open(f"{scratch}/report/{part[0]}").readline().strip().split(",")
    days = sorted({r.day for r in daily.collect()})
    assert header == ["job"] + [str(d) for d in days]


def recording_handler(folder, fail_batch=None):
    """A made-up processing step: writes each event key to ``folder``; fails once on ``fail_batch``."""
    def handle(rows):
        rows = list(rows)
        if not rows:
            return
        batch = rows[0]["batch"] if "batch" in rows[0].asDict() else None
        marker = os.path.join(folder, f"failed-{batch}")
        if fail_batch is not None and batch == fail_batch and not os.path.exists(marker):
            open(marker, "w").close()
            raise RuntimeError("processing failed")
        with open(os.path.join(folder, f"{uuid.uuid4().hex}.jsonl"), "w") as fh:
            for r in rows:
                fh.write(json.dumps({"key": r["key"], "body": r["body"]}) + "\n")
    return handle


def dispatched(folder):
    keys = []
    for name in os.listdir(folder):
        if name.endswith(".jsonl"):
            keys += [json.loads(line)["key"] for line in open(os.path.join(folder, name))]
    return keys


def test_dispatch_next_batch(spark, sf001, scratch):
    out = f"{scratch}/events"
    os.makedirs(out)
    listing = read_table(spark, sf001, "landed_files")
    events = files.dispatch_next_batch(listing, recording_handler(out), limit=10)
    assert sorted(dispatched(out)) == sorted(r.key for r in events.collect())
    assert len(dispatched(out)) == 10


def test_drain_fails_then_resumes_without_repeats(spark, sf001, scratch):
    out = f"{scratch}/events"
    os.makedirs(out)
    listing = read_table(spark, sf001, "landed_files")
    with pytest.raises(Exception):
        files.drain_backlog(spark, listing, f"{scratch}/drain", recording_handler(out, fail_batch=2), limit=10)
    first = dispatched(out)
    assert len(first) == 10
    plan = files.drain_backlog(spark, listing, f"{scratch}/drain", recording_handler(out, fail_batch=2), limit=10)
    keys = dispatched(out)
    assert len(keys) == len(set(keys)) == plan.count() == files.pending_files(listing).count()


def test_refile_and_samples_copy_files(spark, scratch):
    src, dst = f"{scratch}/bucket", f"{scratch}/dev"
    names = ["exports/s/r_2024_03_01.csv", "exports/s/r_2024_13_01.csv",
             "warehouse/t/year=2026/month=11/day=30/part-1.parquet",
             "warehouse/t/year=2026/month=11/day=30/part-2.parquet",
             "warehouse/t/year=2026/month=11/day=30/part-3.parquet"]
    for n in names:
        os.makedirs(os.path.dirname(f"{src}/{n}"), exist_ok=True)
        with open(f"{src}/{n}", "w") as fh:
            fh.write(n)
    listing = spark.createDataFrame([(n, len(n), dt.datetime(2026, 11, 30)) for n in names],
                                    "key string, size bigint, modified_at timestamp_ntz")
    dry = files.refile_exports(spark, listing, src, src, f"{scratch}/ledger", dry_run=True)
    assert not os.path.exists(f"{src}/refiled")
    assert {r.status for r in dry.collect()} == {"move", "invalid_date"}
    files.refile_exports(spark, listing, src, src, f"{scratch}/ledger")
    assert open(f"{src}/refiled/year=2024/month=03/day=01/r_2024_03_01.csv").read() == names[0]
    files.refile_exports(spark, listing, src, src, f"{scratch}/ledger")
    ledger = spark.read.parquet(*[f"{scratch}/ledger/{v}" for v in committed_versions(spark, f"{scratch}/ledger")])
    assert ledger.count() == 1
    chosen = files.refresh_dev_samples(spark, listing, src, dst, dt.date(2026, 11, 30))
    assert chosen.count() == 2
    assert sorted(os.listdir(f"{current_version(spark, dst)}/warehouse/t/year=2026/month=11/day=30")) == ["part-1.parquet", "part-2.parquet"]


def test_mart_load_summary_counts_written_rows(spark, sf001, scratch):
    summary = issues.issue_mart_load(spark, sf001, workspace=f"{scratch}/mart")
    totals = {r.table: r.rows for r in summary.groupBy("table").agg(F.sum("rows").alias("rows")).collect()}
    assert totals["issues"] == issues.issue_mart_issues(spark, sf001).count()
    assert totals["status_intervals"] == issues.issue_mart_status_intervals(spark, sf001).count()
