"""CSV reports."""

from __future__ import annotations

from pyspark.sql import DataFrame


def csv_report(df: DataFrame, target: str, single_file: bool = True) -> None:
    """Header CSV with RFC-4180 quoting; empty strings and nulls are both written as empty
    fields, and leading or trailing spaces are kept."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode("errorifexists").option("header", "true").option("emptyValue", "")
     .option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(target))
