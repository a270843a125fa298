"""Replace some keys of several tables at once.

A load writes each of its tables into a folder of its own and then one commit
record naming the keys it covers.  Readers take every key from the newest
committed load that covers it.  So a load that fails, even between two tables,
changes nothing; a key that a load covers without having rows for it reads as
empty; and keys it does not cover keep their earlier rows.  Nothing is deleted.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshore.sinks.versions import committed_versions, new_version_name, spread_by_keys, write_version

LOAD = "load"


def replace_keys(tables: Mapping[str, DataFrame], target: str, key: str, covered: DataFrame,
                 formats: Mapping[str, str] | None = None) -> str:
    """Write ``tables`` under ``target`` as one load that replaces the keys in ``covered``; return the load's name.

    ``covered`` has the column ``key``; every key of the tables must be in it.  ``formats`` names the file format of tables
    other than Parquet.  Loads may run side by side; of two that cover a key the later one's rows count.
    """
    load = new_version_name().split("=", 1)[1]
    for name, df in tables.items():
        (spread_by_keys(df, [key]).write.mode("errorifexists").format((formats or {}).get(name, "parquet"))
         .partitionBy(key).save(f"{target}/{name}/{LOAD}={load}"))
    schemas = F.create_map(*[F.lit(text) for name, df in tables.items() for text in (name, df.schema.json())])
    write_version(covered.select(key).distinct().select(key, F.lit(load).alias(LOAD), schemas.alias("schemas")).coalesce(1), f"{target}/commits")
    return load


def current_loads(spark: SparkSession, target: str, key: str, table: str | None = None) -> DataFrame:
    """The newest committed load of every key (that wrote ``table``, if given), with the schemas of its tables."""
    records = [f"{target}/commits/{name}" for name in committed_versions(spark, target=f"{target}/commits")]
    if not records:
        raise FileNotFoundError(f"no committed load under {target}")
    loads = spark.read.parquet(*records)
    if table is not None:
        loads = loads.where(F.map_contains_key("schemas", F.lit(table)))
    return loads.groupBy(key).agg(F.max_by(F.struct(LOAD, "schemas"), LOAD).alias("_newest")).select(key, "_newest.*")


def read_replaced(spark: SparkSession, target: str, table: str, key: str, fmt: str = "parquet") -> DataFrame:
    """The current rows of one table.  Its columns are those of the newest load; earlier rows have null in new ones."""
    current = current_loads(spark, target, key, table)
    # One row per load that still provides a key, not per key.
    loads = current.groupBy(LOAD).agg(F.first(F.col("schemas")[table]).alias("schema")).orderBy(LOAD).collect()
    if not loads:
        raise FileNotFoundError(f"no committed load of {table} under {target}")
    schema = StructType.fromJson(json.loads(loads[-1]["schema"]))
    files = spark.read.format(fmt).schema(StructType(list(schema)).add(LOAD, "string")).option("basePath", f"{target}/{table}")
    rows = files.load([f"{target}/{table}/{LOAD}={row[LOAD]}" for row in loads])
    owner = current.select(F.col(key).alias("_key"), F.col(LOAD).alias("_load"))
    return rows.join(F.broadcast(owner), rows[key].eqNullSafe(owner["_key"]) & (rows[LOAD] == owner["_load"]), "left_semi").select(*schema.names)
