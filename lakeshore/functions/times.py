"""Time parsing, zone conversion, calendar labels and day counts.

Everything works on TIMESTAMP_NTZ values, so no result depends on the
session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshore.functions import col_of

# Tracker timestamps: seconds, a '.', one to six fraction digits, then 'Z' or '+0000'.
TRACKER_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}(Z|\+0000)$"
ISO_SECONDS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DAY_FIRST_PATTERN = r"^(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"

MICROS_PER_DAY = 86_400_000_000


def ntz_literal(value: dt.date | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal; a date means its 00:00."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def parse_tracker_time(c: Column | str) -> Column:
    """Tracker text to UTC wall time; any other form gives null."""
    c = col_of(c)
    body = F.regexp_replace(c, r"(Z|\+0000)$", "")
    return F.when(c.rlike(TRACKER_TIME_PATTERN), body.try_cast("timestamp_ntz"))


def parse_iso_seconds(c: Column | str) -> Column:
    """Strict 'yyyy-MM-dd HH:mm:ss' text to TIMESTAMP_NTZ; null if malformed or invalid."""
    c = col_of(c)
    return F.when(c.rlike(ISO_SECONDS_PATTERN), c.try_cast("timestamp_ntz"))


def parse_day_first(c: Column | str) -> Column:
    """'d.M.yyyy H:m:s' text (fields may be unpadded) to TIMESTAMP_NTZ."""
    c = col_of(c)

    def part(i: int) -> Column:
        return F.regexp_extract(c, DAY_FIRST_PATTERN, i).try_cast("int")

    iso = F.format_string("%04d-%02d-%02d %02d:%02d:%02d", part(3), part(2), part(1), part(4), part(5), part(6))
    return F.when(c.rlike(DAY_FIRST_PATTERN), iso.try_cast("timestamp_ntz"))


def day_first_text(ts: Column) -> Column:
    """TIMESTAMP_NTZ to 'dd.MM.yyyy HH:mm:ss' text."""
    return F.format_string(
        "%02d.%02d.%04d %02d:%02d:%02d",
        F.dayofmonth(ts), F.month(ts), F.year(ts), F.hour(ts), F.minute(ts), F.second(ts),
    )


def local_to_utc(ntz: Column, zone: str) -> Column:
    """Wall time in ``zone`` to UTC wall time.

    In the skipped spring hour the earlier offset applies (02:30 Berlin is
    01:30 UTC); in the repeated autumn hour the first occurrence wins
    (02:30 Berlin is 00:30 UTC).
    """
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), ntz)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to ``ts`` (a duration written as a time)."""
    return F.timestamp_diff("SECOND", ntz_literal(dt.datetime(1970, 1, 1)), ts)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Seconds from start to end, truncated toward zero."""
    return F.timestamp_diff("SECOND", start, end)


def elapsed_days(start: Column, end: Column) -> Column:
    """Floor of the elapsed time in 24-hour days; null if either end is null."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(float(MICROS_PER_DAY))).cast("bigint")


def _weekdays_before(day: Column) -> Column:
    # Monday-Friday dates from Monday 1969-12-29 up to, not including, ``day``.
    n = F.unix_date(day).cast("bigint") + 3
    r = F.pmod(n, F.lit(7))
    return ((n - r) / 7).cast("bigint") * 5 + F.least(r, F.lit(5))


def business_days(start: Column, end: Column) -> Column:
    """Monday-Friday dates d with date(start) <= d < date(end).

    When the end date is earlier, the count is negative: minus the weekdays d
    with date(end) < d <= date(start).  No holidays.
    """
    a, b = F.to_date(start), F.to_date(end)
    forward = _weekdays_before(b) - _weekdays_before(a)
    backward = _weekdays_before(F.date_add(b, 1)) - _weekdays_before(F.date_add(a, 1))
    return F.when(b >= a, forward).otherwise(backward)


def date_id(ts: Column) -> Column:
    """Integer yyyyMMdd."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def week_label(ts: Column) -> Column:
    """Calendar year, '_', unpadded ISO week: 2024-12-30 is '2024_1', 2021-01-01 is '2021_53'."""
    return F.concat(F.year(ts).cast("string"), F.lit("_"), F.weekofyear(ts).cast("string"))


def month_label(ts: Column, sep: str = "_") -> Column:
    return F.concat(F.year(ts).cast("string"), F.lit(sep), F.lpad(F.month(ts).cast("string"), 2, "0"))


def week_start(ts: Column) -> Column:
    """Monday 00:00 of the week holding ``ts``."""
    day = F.to_date(ts)
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7))).cast("timestamp_ntz")


def weekday_name(ts: Column) -> Column:
    return F.date_format(F.to_date(ts), "EEEE")


def date_text(ts: Column) -> Column:
    return F.to_date(ts).cast("string")
