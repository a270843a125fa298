"""Issue-tracker mart.

Raw issue documents (nested fields and changelog histories) become four
tables: sprints, issue-sprint links, flat issues and time-in-status
intervals.  All boards load in one plan with ``board_id`` as a column.
Per-issue work (status changes, sprint tokens, intervals) is done with
array functions inside each row, so it needs no shuffle; only
de-duplication, the epic lookup and the reports group across rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions import times
from lakeshore.functions.numbers import int_or_null
from lakeshore.functions.text import join_names, join_texts
from lakeshore.operators.joins import broadcast_if_small
from lakeshore.operators.latest import first_per_key
from lakeshore.session import fresh_dir, written_once
from lakeshore.sinks.loads import read_replaced, replace_keys
from lakeshore.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2026, 11, 30)
LOOK_BACK_DAYS = 365

ISSUE_COLUMNS = [
    "issue_id", "board_id", "summary", "story_points", "labels", "components", "issue_type", "flagged",
    "resolved_at", "resolution", "status", "column_name", "environment", "created_at", "active_sprint_id",
    "epic_name", "priority_name", "fix_versions", "project_key",
]


def _empty_texts() -> Column:
    return F.array().cast("array<string>")


def _histories() -> Column:
    return F.coalesce(F.col("changelog.histories"), F.array().cast(
        "array<struct<created:string,author:struct<displayName:string>,"
        "items:array<struct<field:string,fromString:string,toString:string,from:string,to:string>>>>"))


def _items(h: Column) -> Column:
    return F.coalesce(h["items"], F.array().cast(
        "array<struct<field:string,fromString:string,toString:string,from:string,to:string>>"))


def is_status_change(item: Column) -> Column:
    """A status item whose from and to names differ (null against text differs)."""
    return (item["field"] == "status") & ~item["fromString"].eqNullSafe(item["toString"])


# ---------------------------------------------------------------- documents

def history_count() -> Column:
    """Number of changelog histories (0 without a changelog)."""
    return F.size(_histories())


def latest_documents(issues: DataFrame) -> DataFrame:
    """One document per (board_id, id): the latest parsed ``fields.updated`` wins, a value beats null.

    Key, summary and the longer changelog only decide between documents
    tied on that time, so the pick is deterministic.
    """
    order = [times.parse_tracker_time("fields.updated").desc_nulls_last(),
             F.col("key").asc_nulls_last(), F.col("fields.summary").asc_nulls_last(),
             history_count().desc()]
    return first_per_key(issues, ["board_id", "id"], order)


def scoped(issues: DataFrame, boards: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Documents a board loads: its board is listed, the type is not excluded for that board,
    and the issue was created or updated since 00:00 of ``as_of`` - 365 days."""
    cfg = broadcast_if_small(boards.select("board_id", F.col("excluded_task_types").alias("_excluded")))
    issue_type = F.col("fields.issuetype.name")
    excluded = F.coalesce(F.array_contains(F.col("_excluded"), issue_type), F.lit(False))
    cutoff = times.ntz_literal(as_of - dt.timedelta(days=LOOK_BACK_DAYS))
    recent = (times.parse_tracker_time("fields.created") >= cutoff) | (times.parse_tracker_time("fields.updated") >= cutoff)
    return (issues.join(cfg, "board_id")
            .where((issue_type.isNull() | ~excluded) & F.coalesce(recent, F.lit(False)))
            .drop("_excluded"))


def mart_documents(issues: DataFrame, boards: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The documents the mart loads: scoped, then one per board and id."""
    return latest_documents(scoped(issues, boards, as_of))


def invalid_reason() -> Column:
    """The first broken required-field rule of a raw document, or null when it is valid.

    Rules in order: 'id' (integer text, surrounding spaces allowed), 'key' and
    'summary' (not null), 'history_created' (every history has a created
    time; a missing changelog or history list is fine).
    """
    histories_ok = F.coalesce(F.forall(F.col("changelog.histories"), lambda h: h["created"].isNotNull()), F.lit(True))
    return (F.when(int_or_null("id", "bigint").isNull(), "id")
            .when(F.col("key").isNull(), "key")
            .when(F.col("fields.summary").isNull(), "summary")
            .when(~histories_ok, "history_created"))


def validate_documents(issues: DataFrame) -> DataFrame:
    """Typed ids plus the first broken required-field rule of every raw document."""
    reason = invalid_reason()
    return issues.select("id", int_or_null("id", "bigint").alias("issue_id"), "board_id", "key",
                         reason.isNull().alias("valid"), reason.alias("reason"))


# ---------------------------------------------------------------- boards

def status_columns(boards: DataFrame) -> DataFrame:
    """(board_id, status_id) -> column name; a status listed under several columns takes the last."""
    cols = boards.select("board_id", F.posexplode("column_config.columns").alias("_cpos", "_col"))
    sts = cols.select("board_id", "_cpos", F.col("_col.name").alias("column_name"),
                      F.posexplode("_col.statuses").alias("_spos", "_st"))
    keyed = sts.select("board_id", int_or_null("_st.id", "bigint").alias("status_id"), "column_name", "_cpos", "_spos")
    return (keyed.where(F.col("status_id").isNotNull())
            .groupBy("board_id", "status_id")
            .agg(F.max_by("column_name", F.struct("_cpos", "_spos")).alias("column_name")))


# ---------------------------------------------------------------- changelog

def status_changes(issues: DataFrame) -> DataFrame:
    """Every real status change, in changelog array order, with 0-based positions."""
    h = issues.select("id", "board_id", F.posexplode(F.col("changelog.histories")).alias("history_pos", "_h"))
    it = h.select("id", "board_id", "history_pos", F.col("_h.created").alias("_created"),
                  F.posexplode(F.col("_h.items")).alias("item_pos", "_i"))
    return it.where(is_status_change(F.col("_i"))).select(
        "id", "board_id", "history_pos", "item_pos",
        times.parse_tracker_time("_created").alias("changed_at"),
        F.col("_i.fromString").alias("from_status"), F.col("_i.toString").alias("to_status"),
        F.col("_i.from").alias("from_id"), F.col("_i.to").alias("to_id"))


def changes_over_time(changed: Callable[[Column], Column]) -> Column:
    """The changelog items that ``changed`` picks as an array of (at, position, from, to, from_name, to_name), by time.

    Items of one time keep their order in the changelog; those whose time does not parse are left out.
    """
    timed = F.flatten(F.transform(_histories(), lambda h, k: F.transform(
        F.filter(_items(h), changed), lambda i, n: F.struct(
            times.parse_tracker_time(h["created"]).alias("at"), F.struct(k.alias("history"), n.alias("item")).alias("position"),
            i["from"].alias("from"), i["to"].alias("to"), i["fromString"].alias("from_name"), i["toString"].alias("to_name")))))
    return F.array_sort(F.filter(timed, lambda c: c["at"].isNotNull()))


def sprint_ids(listed: Column) -> Column:
    """The whole numbers of a comma list of sprint ids."""
    stripped = F.transform(F.coalesce(listed, _empty_texts()), lambda t: F.regexp_replace(t, r"(?U)^\s+|\s+$", ""))
    ids = F.transform(F.filter(stripped, lambda t: t.isNotNull() & (t != "")), lambda t: int_or_null(t, "bigint"))
    return F.filter(ids, lambda t: t.isNotNull())


def is_sprint_change(item: Column) -> Column:
    return item["field"] == "Sprint"


def sprint_tokens() -> Column:
    """Sprint ids named by Sprint items, in (history, item, from-then-to, list) order."""
    def item_tokens(i: Column) -> Column:
        return F.concat(F.coalesce(F.split(i["from"], ","), _empty_texts()),
                        F.coalesce(F.split(i["to"], ","), _empty_texts()))

    return sprint_ids(F.flatten(F.transform(_histories(), lambda h: F.flatten(
        F.transform(F.filter(_items(h), is_sprint_change), item_tokens)))))


def active_sprint() -> Column:
    """The last sprint id named; null when none."""
    return F.try_element_at(sprint_tokens(), F.lit(-1))


def issue_sprint_links(docs: DataFrame) -> DataFrame:
    tokens = docs.select("board_id", int_or_null("id", "bigint").alias("issue_id"),
                         F.explode(F.array_distinct(sprint_tokens())).alias("sprint_id"))
    return tokens.select("board_id", "sprint_id", "issue_id").distinct()


def status_intervals(docs: DataFrame) -> DataFrame:
    """n status changes give n + 1 intervals; no change gives none.

    Row 0 starts at creation in the first change's from status; row k starts
    at change k in its to status; each ends where the next starts and the
    last is open.  Built per row from the changelog arrays, so no shuffle.
    """
    changes = F.flatten(F.transform(_histories(), lambda h: F.transform(
        F.filter(_items(h), is_status_change),
        lambda i: F.struct(i["fromString"].alias("f"), i["toString"].alias("status"), h["created"].alias("ts")))))
    with_changes = docs.select("id", "board_id", F.col("fields.created").alias("_created"), changes.alias("_ch"))
    starts = F.when(F.size("_ch") > 0, F.concat(
        F.array(F.struct(F.col("_ch")[0]["f"].alias("status"), F.col("_created").alias("ts"))),
        F.transform("_ch", lambda c: F.struct(c["status"].alias("status"), c["ts"].alias("ts")))))
    with_starts = with_changes.select("id", "board_id", starts.alias("_starts"))
    intervals = F.transform("_starts", lambda s, i: F.struct(
        i.alias("position"), s["status"].alias("status"), s["ts"].alias("_from"),
        F.try_element_at(F.col("_starts"), i + 2)["ts"].alias("_to")))
    rows = with_starts.select("id", "board_id", F.inline(intervals))
    from_at = times.parse_tracker_time("_from")
    to_at = times.parse_tracker_time("_to")
    return (rows.select(int_or_null("id", "bigint").alias("issue_id"), "board_id",
                        F.col("position").cast("int").alias("position"), "status",
                        from_at.alias("from_at"), to_at.alias("to_at"))
            .withColumn("days", times.elapsed_days(F.col("from_at"), F.col("to_at")))
            .withColumn("business_days", times.business_days(F.col("from_at"), F.col("to_at")).cast("bigint")))


# ---------------------------------------------------------------- epics and issues

def epic_names(docs: DataFrame, all_issues: DataFrame) -> DataFrame:
    """Per document: its epic key and the epic name found on the issue carrying that key.

    The lookup is cut to keys actually named as epics before it is
    de-duplicated, so it grows with the number of epics, not of issues; the
    planner broadcasts it once its runtime size is known, and a hot epic is
    split by the skew-join handling otherwise.
    """
    named = docs.select(F.col("fields.customfield_10005").alias("_epic_key")).where(
        F.col("_epic_key").isNotNull()).distinct()
    carriers = all_issues.join(named, F.col("key") == F.col("_epic_key"), "left_semi")
    lookup = first_per_key(carriers, ["key"], [times.parse_tracker_time("fields.updated").desc_nulls_last(),
                                               F.col("fields.customfield_10006").asc_nulls_last()]).select(
        F.col("key").alias("_lookup_key"), F.col("fields.customfield_10006").alias("_lookup_name"))
    # Issues without an epic get a key of their own that no issue carries, so they do not all meet in one task.
    wanted = F.coalesce(F.col("fields.customfield_10005"), F.concat(F.lit("\0"), F.col("id")))
    joined = docs.join(lookup, wanted == F.col("_lookup_key"), "left")
    name = F.when(F.col("fields.customfield_10005").isNull(), F.col("fields.customfield_10006")).otherwise(
        F.col("_lookup_name"))
    return joined.withColumn("epic_key", F.col("fields.customfield_10005")).withColumn(
        "epic_name", name).drop("_lookup_key", "_lookup_name")


def issue_rows(docs: DataFrame, boards: DataFrame, all_issues: DataFrame) -> DataFrame:
    """Flatten mart documents to the 19-column issue table."""
    cols = broadcast_if_small(status_columns(boards).select(
        F.col("board_id").alias("_cb"), F.col("status_id").alias("_cs"), "column_name"))
    with_epic = epic_names(docs, all_issues)
    status_id = int_or_null("fields.status.id", "bigint")
    joined = with_epic.join(cols, (F.col("board_id") == F.col("_cb")) & (status_id == F.col("_cs")), "left")

    def f(name: str) -> Column:
        return F.col(f"fields.{name}")

    return joined.select(
        int_or_null("id", "bigint").alias("issue_id"),
        "board_id",
        f("summary").alias("summary"),
        f("customfield_10002").alias("story_points"),
        join_texts(f("labels")).alias("labels"),
        join_names(f("components")).alias("components"),
        f("issuetype.name").alias("issue_type"),
        F.when(f("flagged"), 1).otherwise(0).cast("bigint").alias("flagged"),
        times.parse_tracker_time(f("resolutiondate")).alias("resolved_at"),
        f("resolution.name").alias("resolution"),
        f("status.name").alias("status"),
        "column_name",
        f("customfield_11115.value").alias("environment"),
        times.parse_tracker_time(f("created")).alias("created_at"),
        active_sprint().alias("active_sprint_id"),
        "epic_name",
        f("priority.name").alias("priority_name"),
        join_names(f("fixVersions")).alias("fix_versions"),
        f("project.key").alias("project_key"),
    )


def sprint_rows(sprints: DataFrame, boards: DataFrame) -> DataFrame:
    listed = sprints.join(broadcast_if_small(boards.select("board_id")), "board_id", "left_semi").dropDuplicates()
    return listed.select(
        F.col("id").alias("sprint_id"), "board_id", "name",
        times.parse_tracker_time("startDate").alias("start_at"),
        times.parse_tracker_time("endDate").alias("end_at"),
        times.parse_tracker_time("activatedDate").alias("activated_at"),
        times.parse_tracker_time("completeDate").alias("complete_at"))


# ---------------------------------------------------------------- reports

def sprint_load_report(sprints: DataFrame, links: DataFrame, issues: DataFrame) -> DataFrame:
    linked = links.groupBy("board_id", "sprint_id").agg(F.countDistinct("issue_id").alias("linked_issues"))
    active = (issues.where(F.col("active_sprint_id").isNotNull())
              .groupBy("board_id", F.col("active_sprint_id").alias("sprint_id"))
              .agg(F.count(F.lit(1)).alias("active_issues"), F.sum("story_points").alias("active_points")))
    base = sprints.select("board_id", "sprint_id", "name")
    out = base.join(linked, ["board_id", "sprint_id"], "left").join(active, ["board_id", "sprint_id"], "left")
    return out.select("board_id", "sprint_id", "name",
                      F.coalesce("linked_issues", F.lit(0)).cast("bigint").alias("linked_issues"),
                      F.coalesce("active_issues", F.lit(0)).cast("bigint").alias("active_issues"),
                      F.coalesce("active_points", F.lit(0.0)).cast("double").alias("active_points"))


def time_by_status(intervals: DataFrame) -> DataFrame:
    closed = intervals.where(F.col("days").isNotNull())
    return (closed.groupBy("board_id", "status")
            .agg(F.count(F.lit(1)).alias("intervals"), F.countDistinct("issue_id").alias("issues"),
                 F.sum("days").alias("total_days"), F.sum("business_days").alias("total_business_days"))
            .withColumn("mean_days", F.col("total_days") / F.col("intervals")))


def days_quantiles(intervals: DataFrame, accuracy: int = 10000) -> DataFrame:
    closed = intervals.where(F.col("days").isNotNull())
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return (closed.groupBy("board_id", "status").agg(F.count(F.lit(1)).alias("intervals"), q.alias("_q"))
            .select("board_id", "status", "intervals", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90")))


# ---------------------------------------------------------------- queries over a table root

def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "issues"), read_table(spark, root, "boards")


def issue_latest_documents(spark: SparkSession, root: str) -> DataFrame:
    docs = latest_documents(read_table(spark, root, "issues"))
    return docs.select("board_id", "id", "key", times.parse_tracker_time("fields.updated").alias("updated_at"),
                       F.col("fields.summary").alias("summary"))


def issue_scope(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    issues, boards = _inputs(spark, root)
    return scoped(issues, boards, as_of).select(
        "id", "board_id", "key", times.parse_tracker_time("fields.created").alias("created_at"),
        times.parse_tracker_time("fields.updated").alias("updated_at"),
        F.col("fields.issuetype.name").alias("issue_type"))


def board_status_columns(spark: SparkSession, root: str) -> DataFrame:
    return status_columns(read_table(spark, root, "boards")).select("board_id", "status_id", "column_name")


def issue_status_changes(spark: SparkSession, root: str) -> DataFrame:
    return status_changes(read_table(spark, root, "issues"))


def issue_active_sprint(spark: SparkSession, root: str) -> DataFrame:
    docs = latest_documents(read_table(spark, root, "issues"))
    return docs.select("board_id", "id", active_sprint().alias("active_sprint_id"))


def issue_epic_names(spark: SparkSession, root: str) -> DataFrame:
    issues = read_table(spark, root, "issues")
    return epic_names(latest_documents(issues), issues).select("board_id", "id", "epic_key", "epic_name")


def issue_document_validation(spark: SparkSession, root: str) -> DataFrame:
    return validate_documents(read_table(spark, root, "issues"))


def issue_mart_sprints(spark: SparkSession, root: str) -> DataFrame:
    return sprint_rows(read_table(spark, root, "sprints"), read_table(spark, root, "boards"))


def issue_mart_issue_sprints(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    issues, boards = _inputs(spark, root)
    return issue_sprint_links(mart_documents(issues, boards, as_of))


def issue_mart_issues(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    issues, boards = _inputs(spark, root)
    return issue_rows(mart_documents(issues, boards, as_of), boards, issues)


def issue_mart_status_intervals(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    issues, boards = _inputs(spark, root)
    return status_intervals(mart_documents(issues, boards, as_of))


def sprint_load(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    issues, boards = _inputs(spark, root)
    docs = mart_documents(issues, boards, as_of)
    return sprint_load_report(sprint_rows(read_table(spark, root, "sprints"), boards),
                              issue_sprint_links(docs), issue_rows(docs, boards, issues))


def status_time_by_board(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return time_by_status(issue_mart_status_intervals(spark, root, as_of)).select(
        "board_id", "status", "intervals", "issues", "total_days", "total_business_days", "mean_days")


def status_days_quantiles(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return days_quantiles(issue_mart_status_intervals(spark, root, as_of))


# ---------------------------------------------------------------- loading the mart

MART_TABLES = ("issues", "sprints", "issue_sprints", "status_intervals")
ARCHIVES = ("raw/issues", "raw/sprints")


def load_issue_mart(spark: SparkSession, root: str, target: str, as_of: dt.date = DEFAULT_AS_OF,
                    board_ids: list[int] | None = None) -> str:
    """Load the mart for ``board_ids`` (all listed boards by default) and return the load's name.

    The four tables, the boards' invalid documents (``quarantine``, with the broken rule) and the
    loaded documents as JSON (``raw/issues``, ``raw/sprints``) are committed together, for just the boards
    loaded.  A failed load changes no table, and a board that has become empty reads as empty.
    """
    raw_issues, boards = _inputs(spark, root)
    if board_ids is not None:
        boards = boards.where(F.col("board_id").isin(board_ids))
    loaded = boards.select("board_id")
    checked = raw_issues.withColumn("reason", invalid_reason())
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    docs = written_once(mart_documents(valid, boards, as_of), "issue_documents")
    sprints = read_table(spark, root, "sprints").join(loaded, "board_id", "left_semi")
    tables = {
        "issues": issue_rows(docs, boards, valid),
        "sprints": sprint_rows(sprints, boards),
        "issue_sprints": issue_sprint_links(docs),
        "status_intervals": status_intervals(docs),
        "quarantine": checked.where(F.col("reason").isNotNull()).join(loaded, "board_id", "left_semi"),
        "raw/issues": scoped(valid, boards, as_of),
        "raw/sprints": sprints,
    }
    return replace_keys(tables, target, "board_id", loaded, {name: "json" for name in ARCHIVES})


def read_mart_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The current rows of one mart table or archive, every board at its latest load."""
    return read_replaced(spark, target, name, "board_id", "json" if name in ARCHIVES else "parquet")


def mart_load_summary(spark: SparkSession, target: str) -> DataFrame:
    """Rows per table and board of a loaded mart, read back from the written tables."""
    parts = [read_mart_table(spark, target, name).groupBy("board_id").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table"), "board_id", "rows") for name in (*MART_TABLES, "quarantine")]
    return reduce(DataFrame.unionByName, parts)


def issue_mart_load(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                    workspace: str | None = None) -> DataFrame:
    """Run the whole mart load into ``workspace`` (a fresh shared folder by default) and report
    the rows written per table and board."""
    target = workspace or fresh_dir(spark, "issue_mart")
    load_issue_mart(spark, root, target, as_of)
    return mart_load_summary(spark, target)
