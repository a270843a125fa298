"""Archived JSON documents: one '{"<entity>s": [...]}' document per board, or JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType


def read_entity_documents(spark: SparkSession, path: str, entity: str, schema: StructType | str) -> DataFrame:
    """Rows of ``entity`` from multi-line documents holding an '<entity>s' array."""
    if isinstance(schema, StructType):
        wrapper: StructType | str = StructType([StructField(f"{entity}s", ArrayType(schema))])
    else:
        wrapper = f"`{entity}s` array<struct<{schema}>>"
    docs = spark.read.schema(wrapper).option("multiLine", "true").json(path)
    return docs.select(F.explode(f"{entity}s").alias("_e")).select("_e.*")


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of JSON Lines files (the archive layout the issue mart writes)."""
    return spark.read.schema(schema).json(path)


def decode_json(raw: DataFrame, column: str, schema: StructType | str, required: list[str],
                stamp: dict[str, object] | None = None) -> tuple[DataFrame, DataFrame]:
    """Type raw JSON text with ``schema`` and split off documents missing a required field.

    Unknown keys are ignored and ids can be typed as text and cast later.
    Text that is not JSON, or lacks one of ``required`` (dotted paths
    allowed), goes to the rejects with the first missing field as reason.
    ``stamp`` adds constant columns (for example the board a page came from).
    """
    parsed = raw.withColumn("_doc", F.from_json(F.col(column), schema))
    missing = F.lit(None).cast("string")
    for name in reversed(required):
        missing = F.when(F.col(f"_doc.{name}").isNull(), F.lit(name)).otherwise(missing)
    # from_json yields a struct of nulls for text that is not JSON, so validity is checked apart.
    reason = F.when(F.try_parse_json(F.col(column)).isNull(), F.lit("not_json")).otherwise(missing)
    marked = parsed.withColumn("_reason", reason)
    for name, value in (stamp or {}).items():
        marked = marked.withColumn(name, F.lit(value))
    extra = list((stamp or {}).keys())
    rows = marked.where(F.col("_reason").isNull()).select("_doc.*", *extra)
    rejects = marked.where(F.col("_reason").isNotNull()).select(column, *extra, F.col("_reason").alias("reason"))
    return rows, rejects
