"""Object keys: names, stems, day-folder paths and storage events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshore.functions import col_of

DAY_FOLDER_PATTERN = r"year=(\d+)/month=(\d+)/day=(\d+)"


def base_name(key: Column | str) -> Column:
    """The part after the last '/'."""
    return F.substring_index(col_of(key), "/", -1)


def file_stem(key: Column | str, marker: str = "_timestamp") -> Column:
    """The base name up to the first ``marker`` (the whole name when absent); case-sensitive."""
    return F.substring_index(base_name(key), marker, 1)


def legacy_stem(key: Column | str, output: bool = False) -> Column:
    """Older naming: cut the key at its first '.', take the base name; for outputs also remove
    every occurrence of the last '-suffix' of that name."""
    stem = base_name(F.substring_index(col_of(key), ".", 1))
    if not output:
        return stem
    last = F.concat(F.lit("-"), F.substring_index(stem, "-", -1))
    return F.when(stem.contains("-"), F.replace(stem, last, F.lit(""))).otherwise(stem)


def date_from_name(key: Column | str, regex: str, fmt: str, shift: int = 0) -> tuple[Column, Column]:
    """(match, date) of the first ``regex`` match in the base name, parsed with ``fmt`` and
    shifted by ``shift`` days; the match is '' without one, the date null when absent or invalid."""
    match = F.regexp_extract(base_name(key), regex, 0)
    day = F.to_date(F.try_to_timestamp(match, F.lit(fmt)))
    return match, F.date_add(day, shift)


def partition_path(day: Column) -> Column:
    """A date as 'year=YYYY/month=MM/day=DD'."""
    return F.format_string("year=%04d/month=%02d/day=%02d", F.year(day), F.month(day), F.dayofmonth(day))


def date_key(key: Column | str) -> Column:
    """Digits of the first 'year=Y/month=M/day=D' in a key, concatenated as written; '' if absent."""
    k = col_of(key)
    return F.concat(*[F.regexp_extract(k, DAY_FOLDER_PATTERN, i) for i in (1, 2, 3)])


def storage_event(bucket: Column, key: Column, size: Column) -> Column:
    """A storage notification body: {"Records":[{"s3":{"bucket":{"name"},"object":{"key","size"}}}]}."""
    record = F.struct(F.struct(F.struct(bucket.alias("name")).alias("bucket"),
                               F.struct(key.alias("key"), size.alias("size")).alias("object")).alias("s3"))
    return F.to_json(F.struct(F.array(record).alias("Records")))
