"""Service-desk tables: outages, daily availability and service offerings.

The feeds arrive as text with display values.  Each load scopes the
records, converts Berlin wall times to UTC text, turns durations into
seconds and splits or renames fields; rows that cannot be converted go to
a quarantine instead of failing the load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions import times
from lakeshore.functions.text import capitalize, mask_keep_last, split_display_name, strip
from lakeshore.operators.coverage import covered_seconds
from lakeshore.operators.joins import broadcast_if_small
from lakeshore.operators.latest import first_per_key
from lakeshore.sinks.versions import write_version
from lakeshore.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2026, 11, 30)
DEFAULT_FLOOR = dt.datetime(2023, 11, 14, 23, 59, 59)
SOURCE_ZONE = "Europe/Berlin"

# The three export fields an outage row must carry, literal dotted names.
EXPORT_FIELDS = ["task_number.cmdb_ci", "task_number.short_description", "task_number.ref_incident.u_workstation"]

OUTAGE_COLUMNS = ["number", "cmdb_ci", "type", "begin", "end", "task_number", *EXPORT_FIELDS, "duration",
                  "u_affected_services"]
AVAILABILITY_COLUMNS = ["start", "end", "type", "service_offering", "service_commitment", "allowed_downtime",
                        "scheduled_downtime", "scheduled_availability"]
# Offering snapshot: source name -> published name.
OFFERING_RENAMES = [
    ("name", "name"),
    ("busines_criticality", "parent.service_classification"),
    ("parent", "parent"),
    ("used_for", "portfolio_status"),
    ("operational_status", "service_status"),
    ("owned_by", "owned_by"),
    ("managed_by", "delivery_manager"),
    ("support_group", "support_group"),
    ("cost_center", "cost_center"),
]


def updated_recently(c: Column | str, as_of: dt.date) -> Column:
    """The date of a 'yyyy-MM-dd HH:mm:ss' text is ``as_of`` or the day before."""
    day = F.to_date(times.parse_iso_seconds(c))
    return day.isin(as_of, as_of - dt.timedelta(days=1))


# ---------------------------------------------------------------- outages

def outage_scope_rows(outages: DataFrame, items: DataFrame | Iterable[str] = (), delta: bool = False,
                      as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Planned outages, outages affecting listed services, or on monitored items.

    ``items`` may be a list of item names or a one-column DataFrame of them
    (a membership table for large lists).
    """
    base = (F.col("type") == "planned") | (F.col("u_affected_services") != "")
    if isinstance(items, DataFrame):
        marks = items.select(F.col(items.columns[0]).alias("_item")).distinct().withColumn("_monitored", F.lit(True))
        df = outages.join(marks, F.col("cmdb_ci") == F.col("_item"), "left")
        cond = base | F.coalesce(F.col("_monitored"), F.lit(False))
        out = df.where(cond).drop("_item", "_monitored")
    else:
        names = list(items)
        cond = base | F.col("cmdb_ci").isin(names) if names else base
        out = outages.where(cond)
    return out.where(updated_recently("sys_updated_on", as_of)) if delta else out


def parse_export(c: Column | str) -> Column:
    """A JSON text as a struct: ``valid`` (the whole text is one JSON value), ``kind`` ('null', 'object' or 'other') and
    ``fields``, the object's (key, value) pairs in order, values as text.

    The parser stops after the first value, so the text is read as the first of two elements of a list: anything
    after its value breaks or lengthens that list.  An object may repeat a key.
    """
    text = F.col(c) if isinstance(c, str) else c
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(',"#end#"]')), "array<string>")
    valid = F.coalesce((F.size(pair) == 2) & (F.try_element_at(pair, F.lit(2)) == "#end#"), F.lit(False))
    kind = F.when(text.rlike(r"^\s*\{"), "object").when(text.rlike(r"^\s*null\s*$"), "null").otherwise("other")
    return F.struct(valid.alias("valid"), kind.alias("kind"), F.map_entries(F.from_json(text, "map<string,string>")).alias("fields"))


def export_field(v: Column, key: str) -> Column:
    """A field of a parsed export JSON; the last one counts if its key repeats."""
    return F.try_element_at(F.filter(v["fields"], lambda f: f["key"] == key), F.lit(-1))["value"]


def export_problem_of(v: Column) -> Column:
    """Why a parsed export JSON is unusable: 'malformed', 'empty' ({} or null), 'not_object' or
    'missing_key'; null when usable."""
    keys = F.transform(v["fields"], lambda f: f["key"])
    has_all = F.forall(F.array(*[F.lit(k) for k in EXPORT_FIELDS]), lambda k: F.array_contains(keys, k))
    return (F.when(~v["valid"], "malformed")
            .when(v["kind"] == "null", "empty")
            .when(v["kind"] != "object", "not_object")
            .when(F.size(keys) == 0, "empty")
            .when(~has_all, "missing_key"))


def export_field_problem(c: Column | str) -> Column:
    """``export_problem_of`` for JSON text."""
    return export_problem_of(parse_export(c))


def _utc_text_or_empty(c: Column) -> tuple[Column, Column]:
    """(converted text, ok flag): '' stays ''; other text must parse as Berlin day-first time."""
    parsed = times.parse_day_first(c)
    text = F.when(c == "", F.lit("")).otherwise(times.day_first_text(times.local_to_utc(parsed, SOURCE_ZONE)))
    ok = (c == "") | parsed.isNotNull()
    return text, ok


def normalise_outages(scoped: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) of the outage table.

    Rows with an unusable export JSON or unparseable begin or end go to the
    quarantine with a reason; the rest become the eleven published columns
    (plus the source columns named in ``keep``).
    """
    begin, begin_ok = _utc_text_or_empty(F.col("begin"))
    end, end_ok = _utc_text_or_empty(F.col("end"))
    parsed = scoped.withColumn("_v", parse_export("u_custom_export_fields"))
    reason = F.coalesce(export_problem_of(F.col("_v")), F.when(~begin_ok, "begin").when(~end_ok, "end"))
    marked = parsed.withColumn("_reason", reason)
    good = marked.where(F.col("_reason").isNull())
    rows = good.select(
        "number", "cmdb_ci", "type", begin.alias("begin"), end.alias("end"), "task_number",
        *[export_field(F.col("_v"), k).alias(k) for k in EXPORT_FIELDS],
        export_field(F.col("_v"), "duration_seconds").try_cast("double").try_cast("bigint").alias("duration"),
        "u_affected_services", *keep)
    quarantine = marked.where(F.col("_reason").isNotNull()).drop("_v").withColumnRenamed("_reason", "reason")
    return rows, quarantine


def latest_outages(outages: DataFrame) -> DataFrame:
    """The normalised outage rows, one per number: of a number read more than once, the most recently updated record."""
    scoped = outage_scope_rows(outages).withColumn("_raw", F.col("u_custom_export_fields"))
    rows, _ = normalise_outages(scoped, keep=("sys_updated_on", "_raw"))
    order = [F.col("sys_updated_on").desc_nulls_last(), F.col("begin").asc_nulls_last(),
             F.col("end").asc_nulls_last(), F.col("_raw").asc_nulls_last()]
    return first_per_key(rows, ["number"], order).drop("_raw")


def outage_month() -> Column:
    """'yyyy-MM' of a normalised begin; null for an outage without one."""
    return F.when(F.col("begin") != "", F.concat(F.substring("begin", 7, 4), F.lit("-"), F.substring("begin", 4, 2)))


def outage_month_totals(outages: DataFrame) -> DataFrame:
    """Monthly count, seconds and open outages per item; ``outages`` has one row per number."""
    return (outages.groupBy("cmdb_ci", outage_month().alias("month"))
            .agg(F.count(F.lit(1)).alias("outages"), F.sum("duration").alias("total_seconds"),
                 F.sum((F.col("end") == "").cast("int")).cast("bigint").alias("open_outages")))


def support_group_load(outages: DataFrame, offerings: DataFrame) -> DataFrame:
    """Monthly outages and outage seconds per support group; ``outages`` has one row per number.

    An outage hits the groups that support an offering of one of its services, each group once.  Outages that hit none
    count under a null group.
    """
    groups = offerings.select(strip("parent").alias("_service"), strip("support_group").alias("support_group")).where(
        "_service != '' and support_group != ''").distinct()
    one = outages.select("number", outage_month().alias("month"), "duration", "u_affected_services")
    services = one.select("number", "month", "duration", F.explode(F.split("u_affected_services", r"[,|]")).alias("_service"))
    hits = services.withColumn("_service", strip("_service")).join(broadcast_if_small(groups), "_service").select("number", "month", "duration", "support_group").distinct()
    missed = one.join(hits.select("number").distinct(), "number", "left_anti").select("number", "month", "duration", F.lit(None).cast("string").alias("support_group"))
    return hits.unionByName(missed).groupBy("support_group", "month").agg(F.count(F.lit(1)).alias("outages"), F.sum("duration").alias("total_seconds"))


# ---------------------------------------------------------------- availability

def availability_scope_rows(avail: DataFrame, as_of: dt.date = DEFAULT_AS_OF, floor: dt.datetime = DEFAULT_FLOOR,
                            delta: bool = False, offerings: DataFrame | Iterable[str] | None = None) -> DataFrame:
    """Daily records started after ``floor`` and by the end of ``as_of``; with ``delta`` only those
    updated that day or the day before; with ``offerings`` (ids, or a one-column table of them)
    only records of those service offerings."""
    start = times.parse_iso_seconds("start")
    end_of_day = times.ntz_literal(as_of + dt.timedelta(days=1))
    cond = (F.col("type") == "daily") & (start > times.ntz_literal(floor)) & (start < end_of_day)
    out = avail.where(cond)
    if isinstance(offerings, DataFrame):
        ids = offerings.select(F.col(offerings.columns[0]).alias("_offering")).distinct()
        out = out.join(ids, F.col("service_offering.value") == F.col("_offering"), "left_semi")
    elif offerings is not None:
        out = out.where(F.col("service_offering.value").isin(list(offerings)))
    return out.where(updated_recently("sys_updated_on", as_of)) if delta else out


def normalise_availability(scoped: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) of the availability table."""
    start_p = times.parse_iso_seconds("start")
    end_p = times.parse_iso_seconds("end")
    offering, commitment = split_display_name(F.col("display_name"))
    reason = F.when(start_p.isNull(), "start").when(end_p.isNull(), "end")
    marked = scoped.withColumn("_reason", reason)
    good = marked.where(F.col("_reason").isNull())
    rows = good.select(
        times.day_first_text(times.local_to_utc(start_p, SOURCE_ZONE)).alias("start"),
        times.day_first_text(times.local_to_utc(end_p, SOURCE_ZONE)).alias("end"),
        capitalize("type").alias("type"),
        offering.alias("service_offering"),
        commitment.alias("service_commitment"),
        times.epoch_seconds(times.parse_iso_seconds("absolute_downtime")).cast("bigint").alias("allowed_downtime"),
        times.epoch_seconds(times.parse_iso_seconds("scheduled_downtime")).cast("bigint").alias("scheduled_downtime"),
        F.nullif(F.col("scheduled_availability"), F.lit("")).try_cast("double").alias("scheduled_availability"),
    )
    quarantine = marked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return rows, quarantine


def availability_month_totals(rows: DataFrame) -> DataFrame:
    month = F.concat(F.substring("start", 7, 4), F.lit("-"), F.substring("start", 4, 2))
    return (rows.dropDuplicates().groupBy("service_offering", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("days"), F.sum("allowed_downtime").alias("downtime_seconds"),
                 F.sum("scheduled_downtime").alias("scheduled_seconds"),
                 F.avg("scheduled_availability").alias("mean_availability")))


def downtime_differences(rows: DataFrame, outages: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The downtime every availability row reports beside the outage time logged for its service in the same period.

    ``rows`` are normalised availability rows, ``outages`` has one normalised row per number.  A service and the
    item of an outage match exactly but for white space around them.  Outages without an end last until
    the end of ``as_of``; those without a begin, or that end before it, are ignored.  Time that several outages cover counts
    once.  A positive difference is downtime that no outage explains, a negative one was not reported.
    """
    end = F.when(F.col("end") == "", times.ntz_literal(as_of + dt.timedelta(days=1))).otherwise(times.parse_day_first("end"))
    logged = outages.select(strip("cmdb_ci").alias("service_offering"), times.parse_day_first("begin").alias("start_at"), end.alias("end_at"))
    reported = rows.select(strip("service_offering").alias("service_offering"), times.parse_day_first("start").alias("start_at"),
                           times.parse_day_first("end").alias("end_at"), F.col("allowed_downtime").alias("reported_seconds"))
    covered = covered_seconds(reported, logged, "service_offering", "start_at", "end_at")
    return covered.select("service_offering", "start_at", "end_at", "reported_seconds", F.col("seconds").alias("outage_seconds"),
                          F.col("intervals").alias("outages"), (F.col("reported_seconds") - F.col("seconds")).alias("difference"))


# ---------------------------------------------------------------- offerings

def offering_rows(offerings: DataFrame, parents: DataFrame | Iterable[str] | None = None) -> DataFrame:
    """The nine renamed offering columns; optionally only offerings whose parent is listed."""
    df = offerings
    if isinstance(parents, DataFrame):
        df = df.join(parents.select(F.col(parents.columns[0]).alias("parent")).distinct(), "parent", "left_semi")
    elif parents is not None:
        df = df.where(F.col("parent").isin(list(parents)))
    return df.select(*[F.col(src).alias(dst) for src, dst in OFFERING_RENAMES])


def masked_owners(offerings: DataFrame, keep: int = 4) -> DataFrame:
    return offerings.select("name", mask_keep_last("owned_by", keep).alias("owned_by_masked"),
                            mask_keep_last("managed_by", keep).alias("managed_by_masked"))


# ---------------------------------------------------------------- queries over a table root

def outage_scope(spark: SparkSession, root: str, items: Iterable[str] = (), delta: bool = False,
                 as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return outage_scope_rows(read_table(spark, root, "outages"), items, delta, as_of)


def outage_table_refresh(spark: SparkSession, root: str, items: Iterable[str] = (), delta: bool = False,
                         as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    rows, _ = normalise_outages(outage_scope(spark, root, items, delta, as_of))
    return rows


def outage_export_field_rejects(spark: SparkSession, root: str) -> DataFrame:
    outages = read_table(spark, root, "outages")
    reason = export_field_problem("u_custom_export_fields")
    return outages.select("number", reason.alias("reason"), "u_custom_export_fields").where(F.col("reason").isNotNull())


def outage_duration_by_item(spark: SparkSession, root: str) -> DataFrame:
    return outage_month_totals(latest_outages(read_table(spark, root, "outages")))


def outage_load_by_support_group(spark: SparkSession, root: str) -> DataFrame:
    """Which teams carry the outages of each month."""
    return support_group_load(latest_outages(read_table(spark, root, "outages")), read_table(spark, root, "offerings"))


def availability_scope(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                       floor: dt.datetime = DEFAULT_FLOOR, delta: bool = False) -> DataFrame:
    return availability_scope_rows(read_table(spark, root, "availabilities"), as_of, floor, delta)


def availability_table_refresh(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                               floor: dt.datetime = DEFAULT_FLOOR, delta: bool = False) -> DataFrame:
    rows, _ = normalise_availability(availability_scope(spark, root, as_of, floor, delta))
    return rows


def availability_outage_check(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Reported downtime against logged outages for every availability record."""
    return downtime_differences(availability_table_refresh(spark, root, as_of), latest_outages(read_table(spark, root, "outages")), as_of)


def availability_by_offering_month(spark: SparkSession, root: str) -> DataFrame:
    return availability_month_totals(availability_table_refresh(spark, root))


def offering_table_refresh(spark: SparkSession, root: str) -> DataFrame:
    return offering_rows(read_table(spark, root, "offerings"))


def offering_owner_masking(spark: SparkSession, root: str) -> DataFrame:
    return masked_owners(read_table(spark, root, "offerings"))


# ---------------------------------------------------------------- publishing

def publish_outage_table(spark: SparkSession, root: str, target: str, quarantine: str,
                         items: Iterable[str] = (), delta: bool = False, as_of: dt.date = DEFAULT_AS_OF) -> str:
    """Stage the outage table and its quarantine; the new version replaces the old one only
    once both writes have committed."""
    rows, bad = normalise_outages(outage_scope(spark, root, items, delta, as_of))
    write_version(bad, quarantine)
    return write_version(rows, target)


def publish_availability_table(spark: SparkSession, root: str, target: str, quarantine: str,
                               as_of: dt.date = DEFAULT_AS_OF, floor: dt.datetime = DEFAULT_FLOOR,
                               delta: bool = False) -> str:
    """Replace the whole availability table, quarantining rows whose times do not parse."""
    rows, bad = normalise_availability(availability_scope(spark, root, as_of, floor, delta))
    write_version(bad, quarantine)
    return write_version(rows, target)


def publish_offering_table(spark: SparkSession, root: str, target: str) -> str:
    return write_version(offering_table_refresh(spark, root), target)
