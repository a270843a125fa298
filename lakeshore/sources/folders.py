"""Day-partitioned datasets (year=/month=/day= folders) read one window at a time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakeshore.sinks.versions import path_exists


def day_folder(root: str, day: dt.date, padded: bool = True) -> str:
    if padded:
        return f"{root.rstrip('/')}/year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"
    return f"{root.rstrip('/')}/year={day.year}/month={day.month}/day={day.day}"


def read_day_folders(spark: SparkSession, root: str, as_of: dt.date, days: int = 16, padded: bool = True,
                     fmt: str = "parquet") -> DataFrame | None:
    """Rows of the day folders [as_of - (days-1), as_of] that exist; None when none does.

    Only those folders are listed and read (Spark's driver checks ``days``
    paths), so a dataset with years of day folders is not discovered in
    full; ``basePath`` keeps year, month and day as columns.
    """
    wanted = [day_folder(root, as_of - dt.timedelta(days=i), padded) for i in range(days)]
    present = [p for p in wanted if path_exists(spark, p)]
    if not present:
        return None
    return spark.read.format(fmt).option("basePath", root).load(sorted(present))
