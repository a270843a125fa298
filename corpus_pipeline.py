"""Prepare a document table for training: drop, clean, deduplicate, redact and pack.

Each stage takes (spark, docs, root) and works on the documents that the stage
before it left.  All but the last return the columns of ``docs``; the last
returns where each document lies in the packed sequences.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.bpe import read_definition
from lakeshore.llm.line_dedup import dedup_lines
from lakeshore.llm.ngram_jaccard import jaccard_classes
from lakeshore.llm.packing import pack, token_pieces
from lakeshore.llm.secrets import redact
from lakeshore.llm.tables import corpus, numbered, staged
from lakeshore.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """``stage`` for documents whose other columns may have any name, also one that the stage adds for itself."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        named, names = numbered(docs, keep=("doc_id", "text", "source", "n_chars"))
        return stage(spark, named, root).select(*[F.col(new).alias(c) for c, new in names.items()])

    return run_stage


@keeps_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on the labelled ones, does not reject."""
    model = train_toxicity(docs, corpus(spark, root, "labels"))
    return score_toxicity(docs, model).where(F.col("score") < THRESHOLD).select(docs.columns)


@keeps_columns
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that an earlier one has; those that held nothing else go."""
    cleaned = dedup_lines(docs).where("n_removed = 0 or text != ''")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


@keeps_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles, and one of equal rows."""
    keyed = docs.withColumn("document", F.xxhash64("doc_id", "text"))
    kept = jaccard_classes(keyed, size=5, percent=80, id_col="document").where("document = component_id").select("document")
    return keyed.join(kept, "document", "left_semi").dropDuplicates(["document"]).select(docs.columns)


@keeps_columns
def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with credentials that look live replaced by their kind."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return pack(token_pieces(docs, read_definition("word_bpe_49k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; every stage's result is written before the next one reads it."""
    docs = corpus(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), f"pipeline-{name}")
    return docs
