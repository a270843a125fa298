"""Golden and edge cases of the service, issue, file and sheet jobs on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import files, issues, reports, schemas, services
from lakeshore.sources.tables import read_table

OUTAGE_COLS = ["number", "cmdb_ci", "type", "begin", "end", "duration", "task_number", "short_description",
               "u_affected_services", "u_custom_export_fields", "sys_updated_on"]


def export_json(seconds=702, **drop):
    doc = {"task_number.cmdb_ci": "Kiosk 1", "task_number.short_description": "slow sync",
           "task_number.ref_incident.u_workstation": "WS-1", "duration_calc": "12 Minutes",
           "duration_seconds": seconds}
    for k in drop:
        doc.pop(k.replace("__", "."), None)
    return json.dumps(doc)


def outage(number, begin, end, export, kind="planned"):
    return (number, "Kiosk 1", kind, begin, end, "12 Minutes", "PRB1", "slow sync", "", export, "2024-11-08 10:00:00")


def test_outage_rows_and_quarantine(spark):
    df = spark.createDataFrame([
        outage("O1", "19.02.2025 16:20:05", "19.02.2025 16:31:47", export_json()),
        outage("O2", "7.3.2024 9:05:00", "", export_json(60)),
        outage("O3", "19.02.2025 16:20:05", "", "{}"),
        outage("O4", "19.02.2025 16:20:05", "", "null"),
        outage("O5", "19.02.2025 16:20:05", "", '{"task_number.cmdb_ci": "x"'),
        outage("O6", "19.02.2025 16:20:05", "", ""),
        outage("O7", "19.02.2025 16:20:05", "", "[1, 2]"),
        outage("O8", "19.02.2025 16:20:05", "", export_json(task_number__cmdb_ci=True)),
        outage("O9", "31.02.2024 10:00:00", "", export_json()),
    ], OUTAGE_COLS)
    rows, quarantine = services.normalise_outages(df)
    got = {r["number"]: r for r in rows.collect()}
    assert set(got) == {"O1", "O2"}
    assert got["O1"]["begin"] == "19.02.2025 15:20:05"
    assert got["O1"]["end"] == "19.02.2025 15:31:47"
    assert got["O1"]["duration"] == 702
    assert got["O1"]["task_number.ref_incident.u_workstation"] == "WS-1"
    assert got["O2"]["begin"] == "07.03.2024 08:05:00"
    assert got["O2"]["end"] == ""
    reasons = {r["number"]: r["reason"] for r in quarantine.collect()}
    assert reasons == {"O3": "empty", "O4": "empty", "O5": "malformed", "O6": "malformed", "O7": "not_object",
                       "O8": "missing_key", "O9": "begin"}
    assert rows.columns == services.OUTAGE_COLUMNS


def test_outage_scope_items_and_delta(spark):
    rows = [outage("A", "01.01.2024 00:00:00", "", "{}", kind="outage"),
            outage("B", "01.01.2024 00:00:00", "", "{}", kind="planned")]
    df = spark.createDataFrame(rows, OUTAGE_COLS)
    assert {r.number for r in services.outage_scope_rows(df).collect()} == {"B"}
    assert {r.number for r in services.outage_scope_rows(df, items=["Kiosk 1"]).collect()} == {"A", "B"}
    items = spark.createDataFrame([("Kiosk 1",)], "item string")
    assert {r.number for r in services.outage_scope_rows(df, items=items).collect()} == {"A", "B"}
    assert services.outage_scope_rows(df, delta=True, as_of=dt.date(2024, 11, 9)).count() == 1
    assert services.outage_scope_rows(df, delta=True, as_of=dt.date(2024, 11, 11)).count() == 0


AV_COLS = ("start string, end string, type string, display_name string, absolute_downtime string, "
           "scheduled_downtime string, scheduled_availability string, "
           "service_offering struct<link:string,value:string>, service_commitment struct<link:string,value:string>, "
           "sys_updated_on string")


def av(start, display="Desk 7 | Desk 7 uptime", down="1970-01-01 00:00:00", kind="daily", avail="99.5",
       offering=None):
    ref = None if offering is None else {"link": f"https://svc.example.invalid/{offering}", "value": offering}
    return (start, start, kind, display, down, "1970-01-01 00:00:01", avail, ref, None, "2024-12-07 10:00:00")


def test_availability_conversions(spark):
    df = spark.createDataFrame([
        av("2024-08-01 07:00:00"),
        av("2024-12-06 07:00:00", display="Desk 7", down="1970-01-01 01:05:34", avail=""),
        av("2024-03-31 02:30:00", display=" Desk\t7 \t| \tDesk 7 uptime | extra", down="1970-01-01 00:00:01"),
        av("2024-10-27 02:30:00"),
        av("2024-13-01 00:00:00"),
    ], AV_COLS)
    rows, quarantine = services.normalise_availability(df)
    got = {r["start"]: r for r in rows.collect()}
    assert set(got) == {"01.08.2024 05:00:00", "06.12.2024 06:00:00", "31.03.2024 01:30:00", "27.10.2024 00:30:00"}
    summer = got["01.08.2024 05:00:00"]
    assert (summer.type, summer.service_offering, summer.service_commitment) == ("Daily", "Desk 7", "Desk 7 uptime")
    assert (summer.allowed_downtime, summer.scheduled_downtime, summer.scheduled_availability) == (0, 1, 99.5)
    winter = got["06.12.2024 06:00:00"]
    assert (winter.service_offering, winter.service_commitment) == ("Desk 7", "")
    assert winter.allowed_downtime == 3934 and winter.scheduled_availability is None
    gap = got["31.03.2024 01:30:00"]
    assert (gap.service_offering, gap.service_commitment, gap.allowed_downtime) == (" Desk\t7", "Desk 7 uptime ", 1)
    assert quarantine.count() == 1


def test_availability_scope(spark):
    df = spark.createDataFrame([av("2023-11-14 23:59:59"), av("2023-11-15 00:00:00"), av("2026-11-30 23:59:59"),
                                av("2026-12-01 00:00:00"), av("2024-01-01 00:00:00", kind="Daily")], AV_COLS)
    kept = [r.start for r in services.availability_scope_rows(df).collect()]
    assert sorted(kept) == ["2023-11-15 00:00:00", "2026-11-30 23:59:59"]
    tagged = spark.createDataFrame([av("2024-01-01 00:00:00", offering="o1"), av("2024-01-02 00:00:00", offering="o2"),
                                    av("2024-01-03 00:00:00")], AV_COLS)
    assert [r.start for r in services.availability_scope_rows(tagged, offerings=["o1"]).collect()] == [
        "2024-01-01 00:00:00"]
    ids = spark.createDataFrame([("o2",), ("o2",)], "id string")
    assert [r.start for r in services.availability_scope_rows(tagged, offerings=ids).collect()] == [
        "2024-01-02 00:00:00"]


def test_offering_renames_and_masking(spark):
    cols = ["name", "busines_criticality", "parent", "used_for", "operational_status", "owned_by", "managed_by",
            "support_group", "cost_center"]
    df = spark.createDataFrame([("Portal", "1 - most", "Web", "Production", "Operational", "Ann Lee", "Bö", "SG", ""),
                                ("Portal", "", "", "", "", "", "Zoë Ångström", "", "")], cols)
    out = services.offering_rows(df)
    assert out.columns == [dst for _, dst in services.OFFERING_RENAMES]
    assert out.collect()[0]["parent.service_classification"] == "1 - most"
    masked = services.masked_owners(df).collect()
    assert (masked[0].owned_by_masked, masked[0].managed_by_masked) == ("***" + " Lee", "Bö")
    assert masked[1].owned_by_masked == "" and masked[1].managed_by_masked == "********tröm"
    assert len(masked[1].managed_by_masked) == len("Zoë Ångström")


# ---------------------------------------------------------------- issues

def history(created, *items):
    return {"created": created, "author": {"displayName": "A. Person"}, "items": list(items)}


def item(field, from_string=None, to_string=None, frm=None, to=None):
    return {"field": field, "fromString": from_string, "toString": to_string, "from": frm, "to": to}


def issue_doc(schema_df, id_, histories, created="2025-02-13T09:24:30.000+0000", updated="2026-11-20T10:00:00.000Z",
              labels=("a",), key=None, board_id=4101, issue_type="Task", epic_key=None, epic_name=None):
    fields = {"summary": "made-up issue", "created": created, "updated": updated, "resolutiondate": None,
              "flagged": None, "labels": None if labels is None else list(labels),
              "components": [{"id": "1", "name": "Core"}, {"id": "2", "name": ""}, {"id": "3", "name": None}],
              "fixVersions": [], "issuetype": {"id": "1", "name": issue_type}, "resolution": None,
              "status": {"id": "10004", "name": "Done"}, "priority": None, "project": {"key": "ORCA"},
              "customfield_10002": 3.0, "customfield_10005": epic_key, "customfield_10006": epic_name,
              "customfield_11115": None}
    return {"id": id_, "board_id": board_id, "key": key or f"ORCA-{id_}", "fields": fields,
            "changelog": None if histories is None else {"histories": histories}}


def issues_frame(spark, sf001, docs):
    schema = read_table(spark, sf001, "issues").schema
    return spark.createDataFrame(docs, schema)


# An invented issue: filed on a Thursday, looked at on Friday, built and closed the next Tuesday.
GOLDEN_HISTORIES = [
    history("2025-04-04T15:42:10.250+0000", item("status", "Queue", "Analysis", "310", "320"), item("labels", "", "fleet")),
    history("2025-04-08T08:05:00.000+0000", item("Sprint", None, None, None, "11"), item("status", "Analysis", "Build", "320", "330")),
    history("2025-04-08T19:30:45.500+0000", item("Sprint", None, None, "11", "12"), item("priority", "Low", "High"),
            item("status", "Build", "Closed", "330", "390")),
]


def test_status_intervals_golden(spark, sf001):
    docs = issues_frame(spark, sf001, [issue_doc(None, "100", GOLDEN_HISTORIES, created="2025-04-03T07:10:00.000+0000")])
    rows = issues.status_intervals(docs).orderBy("position").collect()
    filed, seen = dt.datetime(2025, 4, 3, 7, 10), dt.datetime(2025, 4, 4, 15, 42, 10, 250000)
    begun, closed = dt.datetime(2025, 4, 8, 8, 5), dt.datetime(2025, 4, 8, 19, 30, 45, 500000)
    assert [(r.position, r.status, r.from_at, r.to_at, r.days, r.business_days) for r in rows] == [
        (0, "Queue", filed, seen, 1, 1),
        (1, "Analysis", seen, begun, 3, 2),
        (2, "Build", begun, closed, 0, 0),
        (3, "Closed", closed, None, None, None),
    ]


def test_status_interval_edges(spark, sf001):
    docs = issues_frame(spark, sf001, [
        issue_doc(None, "1", [history("2025-02-14T09:00:00.000+0000", item("status", "Open", "Open"))]),
        issue_doc(None, "2", [history("2025-02-17T01:00:00.000Z", item("status", "Open", "Done"))],
                  created="2025-02-14T23:00:00.000+0000"),
        issue_doc(None, "3", [history("2025-02-17T01:00:00+0000", item("status", None, "Done"))]),
        issue_doc(None, "4", None),
        issue_doc(None, "5", []),
        issue_doc(None, "6", [history("2025-02-10T08:00:00.000Z", item("status", "Open", "Done"))],
                  created="2025-02-17T08:00:00.000Z"),
    ])
    got = {}
    for r in issues.status_intervals(docs).collect():
        got.setdefault(r.issue_id, []).append(r)
    assert 1 not in got and 4 not in got and 5 not in got
    first = sorted(got[2], key=lambda r: r.position)[0]
    assert (first.days, first.business_days) == (2, 1)
    broken = sorted(got[3], key=lambda r: r.position)
    assert broken[0].status is None and broken[0].to_at is None and broken[1].from_at is None
    backwards = sorted(got[6], key=lambda r: r.position)[0]
    assert (backwards.days, backwards.business_days) == (-7, -5)


def test_sprints_and_active_sprint(spark, sf001):
    docs = issues_frame(spark, sf001, [
        issue_doc(None, "100", GOLDEN_HISTORIES),
        issue_doc(None, "200", [history("2025-03-01T10:00:00.000Z", item("Sprint", None, None, "11, 12", ""))]),
        issue_doc(None, "300", [history("2025-03-01T10:00:00.000Z", item("Sprint", None, None, None, None))]),
    ])
    links = {(r.sprint_id, r.issue_id) for r in issues.issue_sprint_links(docs).collect()}
    assert links == {(11, 100), (12, 100), (11, 200), (12, 200)}
    active = {r.id: r.a for r in docs.select("id", issues.active_sprint().alias("a")).collect()}
    assert active == {"100": 12, "200": 12, "300": None}


def test_tracker_time_forms(spark):
    from lakeshore.functions.times import parse_tracker_time
    df = spark.createDataFrame([("2025-02-13T09:24:30.000+0000",), ("2025-02-13T09:24:30.5Z",),
                                ("2025-02-13T09:24:30.000+0100",), ("2025-02-13T09:24:30+0000",),
                                ("2025-02-30T09:24:30.000Z",), (None,)], "t string")
    got = [r.p for r in df.select(parse_tracker_time("t").alias("p")).collect()]
    assert got == [dt.datetime(2025, 2, 13, 9, 24, 30), dt.datetime(2025, 2, 13, 9, 24, 30, 500000),
                   None, None, None, None]


def test_issue_rows_labels_epics_and_columns(spark, sf001):
    boards = read_table(spark, sf001, "boards")
    docs = [
        issue_doc(None, "100", GOLDEN_HISTORIES, labels=[], epic_key="ORCA-900"),
        issue_doc(None, "101", [], labels=None, epic_name="own name"),
        issue_doc(None, "102", [], epic_key="ORCA-404"),
        issue_doc(None, "900", [], key="ORCA-900", issue_type="Epic", epic_name="Epic Nine",
                  updated="2026-11-21T10:00:00.000Z"),
        issue_doc(None, "901", [], key="ORCA-900", issue_type="Epic", epic_name="Older Nine",
                  updated="2026-11-01T10:00:00.000Z", board_id=4102),
    ]
    frame = issues_frame(spark, sf001, docs)
    rows = {r.issue_id: r for r in issues.issue_rows(frame, boards, frame).collect()}
    assert rows[100].labels == "" and rows[101].labels is None
    assert rows[100].components == "Core"
    assert rows[100].epic_name == "Epic Nine" and rows[101].epic_name == "own name" and rows[102].epic_name is None
    assert rows[100].column_name == "Done" and rows[100].active_sprint_id == 12
    assert rows[100].flagged == 0


def test_board_status_columns_last_listing_wins(spark):
    schema = ("board_id bigint, column_config struct<columns:array<struct<name:string,"
              "statuses:array<struct<id:string,self:string>>>>>")
    cols = [{"name": "Backlog", "statuses": [{"id": "10000", "self": "s"}]},
            {"name": "Selected", "statuses": [{"id": "10001", "self": "s"}]},
            {"name": "Doing", "statuses": [{"id": "3", "self": "s"}, {"id": "10002", "self": "s"}]},
            {"name": "Empty", "statuses": []},
            {"name": "Done", "statuses": [{"id": "10002", "self": "s"}, {"id": "10004", "self": "s"}]}]
    df = spark.createDataFrame([(1, {"columns": cols})], schema)
    got = {(r.status_id, r.column_name) for r in issues.status_columns(df).collect()}
    assert got == {(10000, "Backlog"), (10001, "Selected"), (3, "Doing"), (10002, "Done"), (10004, "Done")}


def test_validation_reasons(spark, sf001):
    bad_history = [history(None, item("status", "A", "B"))]
    docs = [issue_doc(None, " 12 ", []), issue_doc(None, "x1", []), issue_doc(None, "13", bad_history),
            issue_doc(None, "14", None)]
    frame = issues_frame(spark, sf001, docs)
    got = {r.id: (r.issue_id, r.valid, r.reason) for r in issues.validate_documents(frame).collect()}
    assert got == {" 12 ": (12, True, None), "x1": (None, False, "id"), "13": (13, False, "history_created"),
                   "14": (14, True, None)}


# ---------------------------------------------------------------- files

LISTING = "key string, size bigint, modified_at timestamp_ntz"
T0 = dt.datetime(2026, 11, 1, 8, 0)


def listing(spark, keys):
    return spark.createDataFrame([(k, s, T0) for k, s in keys], LISTING)


def inputs_abc():
    return [(f"landing/src/{s}_timestamp=2026-11-01T08:00:00.csv", 10) for s in "abc"] + [
        ("processed/src/a_timestamp=2026-11-01T08:00:00-event.json", 0)]


def test_pending_files_error_rule(spark):
    def pending(keys):
        return sorted(r.stem for r in files.pending_files(listing(spark, keys)).collect())

    assert pending(inputs_abc()) == ["b", "c"]
    assert pending(inputs_abc() + [("errors/src/c_timestamp=2026-11-01T08:00:00.json", 0)]) == ["c"]
    assert pending(inputs_abc() + [("errors/src/z.json", 0)]) == []
    assert pending(inputs_abc() + [("landing/src/d_timestamp=x.csv", 0)]) == ["b", "c"]
    counts = files.reconciliation_counts(listing(spark, inputs_abc() + [("errors/src/c_timestamp=1.json", 5)]),
                                         deny=["landing/src/c_timestamp=2026-11-01T08:00:00.csv"]).collect()[0]
    assert tuple(counts) == (3, 1, 1, 2, 1, 0)


def test_backlog_batches_cover_every_pending_file_once(spark):
    keys = [(f"landing/s/f{i:03d}_timestamp=1.csv", 1) for i in range(57)]
    out = files.backlog_batches(files.pending_files(listing(spark, keys)), limit=10).collect()
    by_key = {r.key: r.batch for r in out}
    assert len(out) == 57 == len(by_key)
    ordered = [by_key[k] for k, _ in sorted(keys)]
    assert ordered == [i // 10 + 1 for i in range(57)]
    body = json.loads(out[0].body)
    assert body["Records"][0]["s3"]["bucket"]["name"] == "landing-bucket"


def test_refile_plan_statuses(spark):
    keys = [("in/r_2024_03_01.csv", 1), ("in/r_2024_02_30.csv", 1), ("in/summary.csv", 1),
            ("in/a/r_2024_05_01.csv", 1), ("in/b/r_2024_05_01.csv", 1), ("in/r_2024_06_02.csv", 1),
            ("out/year=2024/month=06/day=01/r_2024_06_02.csv", 1)]
    plan = files.refile_plan(listing(spark, keys), prefix="in/", shift=-1, target="out")
    got = {r.key: (r.target_key, r.status) for r in plan.collect()}
    assert got["in/r_2024_03_01.csv"] == ("out/year=2024/month=02/day=29/r_2024_03_01.csv", "move")
    assert got["in/r_2024_02_30.csv"] == (None, "invalid_date")
    assert got["in/summary.csv"] == (None, "no_date")
    assert got["in/a/r_2024_05_01.csv"][1] == "collision"
    assert got["in/r_2024_06_02.csv"][1] == "exists"


def test_newest_and_samples(spark):
    keys = [("warehouse/t/year=2026/month=11/day=30/part-2.parquet", 3),
            ("warehouse/t/year=2026/month=11/day=30/part-1.parquet", 3),
            ("warehouse/t/year=2026/month=11/day=30/part-3.parquet", 3),
            ("warehouse/t/year=2026/month=11/day=28/part-1.parquet", 3),
            ("warehouse/t/year=2026/month=13/day=30/part-0.parquet", 3)]
    df = listing(spark, keys)
    assert files.latest_file(df).collect()[0].key.endswith("day=28/part-1.parquet")
    got = [(r.day, r.key[-14:], r.rank) for r in files.sample_files(df, dt.date(2026, 11, 30)).orderBy("rank").collect()]
    assert got == [(dt.date(2026, 11, 30), "part-1.parquet", 1), (dt.date(2026, 11, 30), "part-2.parquet", 2)]


FOOTERS = "key string, size bigint, modified_at timestamp_ntz, footer array<struct<column:string,type:string>>"


def test_schema_drift_only_between_neighbours(spark):
    def f(*cols):
        return [{"column": c, "type": t} for c, t in cols]

    rows = [("warehouse/t/year=2026/month=11/day=1/a.parquet", 1, T0, f(("id", "int64"), ("x", "int64"))),
            ("warehouse/t/year=2026/month=11/day=2/b.parquet", 1, T0, f(("id", "int64"), ("x", "string"))),
            ("warehouse/u/year=2026/month=11/day=1/a.parquet", 1, T0, f(("id", "int64"), ("y", "int64"))),
            ("warehouse/u/year=2026/month=11/day=2/b.parquet", 1, T0, f(("id", "int64"))),
            ("warehouse/u/year=2026/month=11/day=3/c.parquet", 1, T0, f(("id", "int64"), ("y", "string")))]
    files_df = schemas.warehouse_files(spark.createDataFrame(rows, FOOTERS))
    drift = [(r.table, r.column, r.old_type, r.new_date, r.new_type) for r in schemas.schema_drift(files_df).collect()]
    assert drift == [("t", "x", "int64", "2026112", "string")]
    sigs = {(r.table, r.signature): r.files for r in schemas.schema_signatures(files_df).collect()}
    assert sigs[("t", "id:int64,x:string")] == 1
    plan = {r.key[-9:]: r.cast_columns for r in schemas.retype_plan(files_df).collect()}
    assert plan["a.parquet"] in (["x"], ["y"])


# ---------------------------------------------------------------- sheet

def test_clean_sheet_fills_and_normalises(spark):
    # Made-up access sheet rows; _row gives the sheet order.
    sheet = spark.createDataFrame([("Ops ", "DB1", "r1", 1), (None, None, None, 2), (None, None, "r2", 3),
                                   ("\tSales", None, None, 4), (None, " DB2 ", "r3", 5)],
                                  "a string, b string, c string, _row bigint")
    out = reports.clean_sheet(sheet, ["_row"]).orderBy("_row").drop("_row").collect()
    assert [tuple(r) for r in out] == [("Ops", "db1", "r1"), ("Ops", "db1", "r2"), ("Sales", "db1", "r2"),
                                       ("Sales", "db2", "r3")]


def test_run_reports(spark):
    runs = spark.createDataFrame([
        ("r1", "job", dt.datetime(2026, 11, 3, 10, 0, 0), dt.datetime(2026, 11, 3, 10, 0, 59, 999999), "COMPLETED"),
        ("r2", "job", dt.datetime(2026, 11, 3, 11, 0, 0), dt.datetime(2026, 11, 3, 11, 2, 0), "COMPLETED"),
        ("r3", "job", dt.datetime(2026, 11, 4, 11, 0, 0), None, "RUNNING"),
        ("r4", "job", dt.datetime(2026, 11, 5, 11, 0, 0), dt.datetime(2026, 11, 5, 11, 0, 5), "completed"),
        ("r5", "job", dt.datetime(2026, 10, 5, 11, 0, 0), dt.datetime(2026, 10, 5, 11, 0, 5), "FAILED"),
    ], "run_id string, job string, start_at timestamp_ntz, end_at timestamp_ntz, state string")
    done = reports.completed_runs(runs, 2026, 11)
    assert sorted((r.run_id, r.day, r.seconds) for r in done.collect()) == [("r1", 3, 59), ("r2", 3, 120)]
    daily = reports.daily_max_duration(done).collect()
    assert [(r.job, r.day, r.max_seconds, r.runs) for r in daily] == [("job", 3, 120, 2)]
    pivot = reports.duration_pivot(reports.daily_max_duration(done))
    assert pivot.columns == ["job", "3"]
    health = {r.month: r for r in reports.run_health(runs).collect()}
    nov = health["2026-11"]
    assert (nov.runs, nov.completed, nov.failed, nov.running, nov.other) == (4, 3, 0, 1, 0)
    assert nov.failure_share == 0.0 and health["2026-10"].failure_share == 1.0


def test_calendar_labels(spark):
    from lakeshore.functions import times
    df = spark.createDataFrame([(dt.datetime(2024, 12, 30, 10, 0),), (dt.datetime(2021, 1, 1, 0, 0),),
                                (None,)], "t timestamp_ntz")
    got = df.select(times.week_label(F.col("t")).alias("w"), times.date_id(F.col("t")).alias("d"),
                    times.week_start(F.col("t")).alias("m"), times.weekday_name(F.col("t")).alias("n")).collect()
    assert [tuple(r) for r in got] == [("2024_1", 20241230, dt.datetime(2024, 12, 30), "Monday"),
                                       ("2021_53", 20210101, dt.datetime(2020, 12, 28), "Friday"),
                                       (None, None, None, None)]


def test_status_intervals_are_contiguous_on_random_changelogs(spark, sf001):
    import random

    rng = random.Random(7)
    statuses = ["Backlog", "Doing", "Review", "Done", None]
    docs, expected = [], {}
    for n in range(40):
        histories, changes = [], 0
        for h in range(rng.randint(0, 6)):
            items = []
            for _ in range(rng.randint(0, 3)):
                a, b = rng.choice(statuses), rng.choice(statuses)
                field = rng.choice(["status", "status", "Sprint", "Rank"])
                items.append(item(field, a, b))
                changes += field == "status" and a != b
            stamp = f"2025-0{rng.randint(1, 9)}-1{rng.randint(0, 9)}T0{rng.randint(0, 9)}:00:00.000Z"
            histories.append(history(stamp, *items))
        docs.append(issue_doc(None, str(1000 + n), histories))
        expected[1000 + n] = changes + 1 if changes else 0
    frame = issues_frame(spark, sf001, docs)
    got = {}
    for r in issues.status_intervals(frame).collect():
        got.setdefault(r.issue_id, []).append(r)
    for issue_id, want in expected.items():
        rows = sorted(got.get(issue_id, []), key=lambda r: r.position)
        assert len(rows) == want
        assert [r.position for r in rows] == list(range(want))
        for a, b in zip(rows, rows[1:]):
            assert a.to_at == b.from_at
        if rows:
            assert rows[-1].to_at is None


def test_legacy_stems(spark):
    from lakeshore.functions.paths import file_stem, legacy_stem

    df = spark.createDataFrame([("processed/x/abc-event.v1.json",), ("landing/x/abc.csv",),
                                ("processed/x/a-b-event-event.json",), ("landing/x/abc_timestamp=1.csv",)], "key string")
    got = [(r.i, r.o, r.s) for r in df.select(legacy_stem("key").alias("i"), legacy_stem("key", output=True).alias("o"),
                                                  file_stem("key").alias("s")).collect()]
    assert got == [("abc-event", "abc", "abc-event.v1.json"), ("abc", "abc", "abc.csv"),
                   ("a-b-event-event", "a-b", "a-b-event-event.json"), ("abc_timestamp=1", "abc_timestamp=1", "abc")]


def test_text_after_an_export_json_makes_it_malformed(spark):
    texts = ["{} x", export_json() + " junk", "1, 2", '1,"#end#"', "", None, "null", "{}", export_json(), '{"a": 1, "a": 2}']
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    got = [r.p for r in df.select("k", services.export_field_problem("t").alias("p")).orderBy("k").collect()]
    assert got == ["malformed"] * 6 + ["empty", "empty", None, "missing_key"]


def test_masked_assignments_hide_all_up_to_white_space(spark):
    from lakeshore.functions.text import mask_assignments
    df = spark.createDataFrame([("user=ab,c;d&e next=1 end",), ("plain",), (None,)], "t string")
    assert [r.m for r in df.select(mask_assignments("t").alias("m")).collect()] == ["user=**** next=**** end", "plain", None]


def test_a_sheet_with_other_columns_than_names_is_refused(spark):
    sheet = spark.createDataFrame([(1, "a", "b", "c", "d")], "n int, a string, b string, c string, d string")
    with pytest.raises(ValueError):
        reports.clean_sheet(sheet, ["n"])


def test_export_json_may_repeat_a_key(spark):
    # In a session with Spark's own settings, whatever they say about repeated keys.
    text = export_json(5)[:-1] + ', "duration_seconds": 9, "duration_calc": [1, {"x": null}]}'
    rows, quarantine = services.normalise_outages(spark.createDataFrame([outage("O1", "19.02.2025 16:20:05", "", text), outage("O2", "", "", text + " {}")], OUTAGE_COLS))
    assert [(r["number"], r["duration"]) for r in rows.collect()] == [("O1", 9)]
    assert [(r["number"], r["reason"]) for r in quarantine.collect()] == [("O2", "malformed")]


def test_outages_without_begin_have_no_month(spark):
    rows = spark.createDataFrame([("O1", "Kiosk", "", "", 5), ("O2", "Kiosk", "01.02.2026 00:00:00", "", 7)], "number string, cmdb_ci string, begin string, end string, duration long")
    assert {(r.month, r.total_seconds) for r in services.outage_month_totals(rows).collect()} == {(None, 5), ("2026-02", 7)}
