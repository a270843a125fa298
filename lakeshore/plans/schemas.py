"""Parquet schema upkeep for warehouse tables.

Footers (column names and types per file, in order) come from the file
listing or from ``sources.footers.footer_schemas``.  From them: type drift
between consecutive files of a table, the distinct schemas per table, the
retyping plan that makes a table readable as one schema, and the catalog
change report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.paths import date_key
from lakeshore.operators.ordering import next_row
from lakeshore.sources.tables import read_table

WAREHOUSE_PREFIX = "warehouse/"
WHOLE_NUMBERS = ["int8", "int16", "int32", "int64"]


def warehouse_files(listing: DataFrame, prefix: str = WAREHOUSE_PREFIX) -> DataFrame:
    """Parquet files of the warehouse with table, date key and footer."""
    return (listing.where(F.col("key").startswith(prefix) & F.col("footer").isNotNull())
            .select(F.split_part(F.col("key"), F.lit("/"), F.lit(2)).alias("table"), "key", "size",
                    date_key("key").alias("date_key"), "footer"))


def file_order() -> list[Column]:
    return [F.col("date_key"), F.col("key")]


def schema_drift(files: DataFrame) -> DataFrame:
    """Type changes of columns present in a file and the next file of its table.

    The next file comes from a range-partitioned ``next_row``, so a table
    holding most of the files is still spread over many tasks; the
    comparison of the two footers then happens inside the row.  Columns
    absent from either file are not compared.
    """
    pairs = next_row(files.select("table", "date_key", "key", "footer"), "table", ["date_key", "key"],
                     ["key", "date_key", "footer"]).where(F.col("next_in_group")).select(
        "table", "footer", F.col("next_key").alias("new_key"), F.col("next_date_key").alias("new_date"),
        F.col("next_footer").alias("new_footer"))
    changed = F.flatten(F.transform("footer", lambda c: F.transform(
        F.filter("new_footer", lambda n: (n["column"] == c["column"]) & ~n["type"].eqNullSafe(c["type"])),
        lambda n: F.struct(c["column"].alias("column"), c["type"].alias("old_type"), n["type"].alias("new_type")))))
    return pairs.select("table", "new_key", "new_date", F.explode(changed).alias("_c")).select(
        "table", F.col("_c.column").alias("column"), F.col("_c.old_type").alias("old_type"),
        "new_key", "new_date", F.col("_c.new_type").alias("new_type"))


def signature(footer: Column) -> Column:
    """'column:type' pairs of a footer in order, joined with ','."""
    return F.array_join(F.transform(footer, lambda c: F.concat(c["column"], F.lit(":"), c["type"])), ",")


def schema_signatures(files: DataFrame) -> DataFrame:
    dated = F.nullif(F.col("date_key"), F.lit(""))
    return (files.groupBy("table", signature(F.col("footer")).alias("signature"))
            .agg(F.count(F.lit(1)).alias("files"), F.min(dated).alias("first_date"),
                 F.max(dated).alias("last_date"), F.sum("size").alias("bytes")))


def column_types(files: DataFrame) -> DataFrame:
    """(table, key, ordinal, column, type) for every footer entry."""
    return files.select("table", "key", F.posexplode("footer").alias("ordinal", "_c")).select(
        "table", "key", "ordinal", F.col("_c.column").alias("column"), F.col("_c.type").alias("type"))


def retype_plan(files: DataFrame, columns: DataFrame | None = None) -> DataFrame:
    """Per file, the columns to rewrite as nullable string and the footer it will have.

    Without an explicit ``columns`` table (table, column), the columns whose
    type differs between files of a table are chosen: those are the ones
    that stop the table from being read with one schema.
    """
    entries = column_types(files)
    if columns is None:
        columns = (entries.groupBy("table", "column").agg(F.countDistinct("type").alias("_types"))
                   .where(F.col("_types") > 1).select("table", "column"))
    chosen = columns.groupBy("table").agg(F.collect_set("column").alias("_cast"))
    joined = files.join(chosen, "table", "left").withColumn(
        "_cast", F.coalesce(F.col("_cast"), F.array().cast("array<string>")))
    new_footer = F.transform("footer", lambda c: F.struct(
        c["column"].alias("column"),
        F.when(F.array_contains(F.col("_cast"), c["column"]), F.lit("string")).otherwise(c["type"]).alias("type")))
    cast_here = F.array_sort(F.filter(F.transform("footer", lambda c: c["column"]),
                                      lambda n: F.array_contains(F.col("_cast"), n)))
    return joined.select("table", "key", cast_here.alias("cast_columns"),
                         signature(F.col("footer")).alias("old_signature"),
                         signature(new_footer).alias("new_signature")).withColumn(
        "rewrite", F.col("old_signature") != F.col("new_signature"))


def merged_type(types: Column) -> Column:
    """The type that holds the values of all ``types`` (an array): the widest whole number, 'double' for other numbers, else 'string'."""
    kinds = F.array_distinct(types)

    def among(names: list[str]) -> Column:
        return F.size(F.array_except(kinds, F.array(*[F.lit(n) for n in names]))) == 0

    return (F.when(F.size(kinds) == 1, kinds[0]).when(among(WHOLE_NUMBERS[:3]), "int32").when(among(WHOLE_NUMBERS), "int64")
            .when(among([*WHOLE_NUMBERS, "float", "double"]), "double").otherwise("string"))


def catalog_changes(files: DataFrame) -> DataFrame:
    """What refreshing each table's catalog schema changes, now that the files of its latest day have landed.

    The catalog holds the merged schema of the files of all earlier days.  Columns are 'added' if only the latest day has them,
    'retyped' if its files widen the merged type, and 'dropped' if none of its files has them any more (reported only, the
    catalog keeps them).  A table with files of a single day is new and only has additions.  Types are gathered per
    table, column and day before they are compared, so no task holds a table's files.
    """
    daily = column_types(files).join(files.select("key", "date_key"), "key").groupBy("table", "column", "date_key").agg(F.collect_set("type").alias("types"))
    latest = files.groupBy("table").agg(F.max("date_key").alias("_latest"))
    is_new = F.col("date_key") == F.col("_latest")
    merged = daily.join(latest, "table").groupBy("table", "column").agg(
        F.flatten(F.collect_list(F.when(~is_new, F.col("types")))).alias("_before"), F.flatten(F.collect_list(F.when(is_new, F.col("types")))).alias("_now"))
    before = F.when(F.size("_before") > 0, merged_type(F.col("_before")))
    after = F.when(F.size("_now") > 0, merged_type(F.concat("_before", "_now")))
    change = F.when(before.isNull(), "added").when(after.isNull(), "dropped").when(before != after, "retyped")
    return merged.select("table", "column", change.alias("change"), before.alias("catalog_type"), after.alias("file_type")).where("change is not null")


# ---------------------------------------------------------------- queries over a table root

def _files(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_files(read_table(spark, root, "landed_files"))


def parquet_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return schema_drift(_files(spark, root))


def parquet_schema_signatures(spark: SparkSession, root: str) -> DataFrame:
    return schema_signatures(_files(spark, root))


def parquet_column_retype(spark: SparkSession, root: str) -> DataFrame:
    return retype_plan(_files(spark, root))


def catalog_schema_refresh(spark: SparkSession, root: str) -> DataFrame:
    return catalog_changes(_files(spark, root))
