"""Credentials in texts, told apart from examples by who else has them.

Candidates are found by their shape in every whole text.  How many distinct
repositories and owners hold each candidate's value is then counted over the
corpus: a value that many owners share, or that very many repositories hold, is
a widely copied example; one that stays with few looks live.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.executors import ship_by_value
from lakeshore.llm.tables import arrow_schema, corpus, numbered, slices, staged

# Kinds reported wherever they occur: pattern, group that holds the value, its least length.
ALWAYS = {
    "assign": (r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# Public formats of service tokens, signed web tokens, private keys and passwords in addresses.  They are
# reported only while their value is not a widely copied example.
IF_LIVE = {
    "service": (r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}|[sr]k_live_[A-Za-z0-9]{20,}|AIza[A-Za-z0-9_-]{35})", 0, 20),
    "jwt": (r"\beyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", 0, 30),
    "key": (r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\s]{40,}-----END", 0, 40),
    "url": (r"\b[a-z][a-z0-9+.-]{1,20}://[^\s/:@]++:([^\s/:@]{6,}+)@", 1, 6),
}
KINDS = [*ALWAYS, *IF_LIVE]
# Characters without which a kind cannot occur: most texts skip most patterns.
NEEDS = {"assign": "=:", "access": "A", "hex": "0123456789abcdef", "service": "_-A", "jwt": ".", "key": "-", "url": "@"}
# A value is an example from so many owners on, or from so many repositories of fewer owners.
EXAMPLE_OWNERS = 5
EXAMPLE_REPOSITORIES = 1000


def candidates(text: str) -> list[dict]:
    """Candidates of every kind, leftmost and non-overlapping within a kind; positions count code points."""
    found = []
    for rank, kind in enumerate(KINDS):
        pattern, group, least = (ALWAYS | IF_LIVE)[kind]
        if not any(c in text for c in NEEDS[kind]):
            continue
        for match in re.finditer(pattern, text):
            if len(match[group]) >= least:
                value = hashlib.sha256(match[group].encode("utf-8", "surrogatepass")).digest()[:16]
                found.append({"start": match.start(), "rank": rank, "end": match.end(), "value": value})
    return found


CANDIDATE = "struct<start: int, rank: int, end: int, value: binary>"
JUDGED = "struct<start: int, rank: int, end: int, owners: bigint, repositories: bigint>"


def judged_candidates(docs: DataFrame, owner_col: str = "source", repository_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` with ``candidates``: position, kind, and the distinct owners and repositories that hold the value.

    Null texts have none; null owners or repositories are not counted, so a
    value that only they hold looks live.  Only rows with candidates are
    shuffled, and each value's holders are made distinct before they are counted.
    A column ``candidates`` of ``docs`` is replaced.
    """
    docs, names = numbered(docs)
    fields, text_col = docs.schema.fields, names[text_col]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    schema += f", candidate_row long, candidates array<{CANDIDATE}>"
    types = arrow_schema(schema)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for piece in slices(batch):
                columns = {f.name: piece.column(f.name) for f in fields}
                columns["candidate_row"] = range(row, row := row + piece.num_rows)
                columns["candidates"] = [candidates(text.as_py() or "") for text in piece.column(text_col)]
                yield pa.RecordBatch.from_pydict(columns, schema=types)

    found = staged(docs.mapInArrow(find, schema), "secrets")
    each = found.where(F.size("candidates") > 0).select(
        "candidate_row", F.col(names[owner_col]).alias("owner"), F.col(names[repository_col]).alias("repository"),
        F.inline("candidates"))
    owners = each.select("value", "owner").distinct().groupBy("value").agg(F.count("owner").alias("owners"))
    repositories = each.select("value", "repository").distinct().groupBy("value").agg(F.count("repository").alias("repositories"))
    judged = (each.join(owners, "value").join(repositories, "value").groupBy("candidate_row")
              .agg(F.array_sort(F.collect_list(F.struct("start", "rank", "end", "owners", "repositories"))).alias("judged")))
    clean = found.where(F.size("candidates") == 0).withColumn("judged", F.array().cast(f"array<{JUDGED}>"))
    return (found.where(F.size("candidates") > 0).join(judged, "candidate_row").unionByName(clean)
            .select(*[F.col(new).alias(c) for c, new in names.items() if c != "candidates"], F.col("judged").alias("candidates")))


def has_rank(rank: int) -> Callable[[Column], Column]:
    return lambda candidate: candidate["rank"] == rank


def is_live(candidate: Column) -> Column:
    return (candidate["owners"] < EXAMPLE_OWNERS) & (candidate["repositories"] < EXAMPLE_REPOSITORIES)


def redact(docs: DataFrame, text_col: str = "text", owner_col: str = "source", repository_col: str = "doc_id") -> DataFrame:
    """``docs`` with every live-looking credential in ``text_col`` replaced by ``[kind]``; examples stay."""
    docs, names = numbered(docs)
    text_col = names[text_col]
    judged = judged_candidates(docs, names[owner_col], names[repository_col], text_col)
    live = F.filter("candidates", is_live)
    # Where spans overlap, only what follows the longest reach so far is replaced again.
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, c: Column) -> Column:
        begin = F.greatest(done["at"], c["start"])
        between = F.substring(F.col(f"`{text_col}`"), done["at"] + 1, begin - done["at"])
        mark = F.when(c["start"] >= done["at"], F.concat(F.lit("["), F.element_at(F.array(*map(F.lit, KINDS)), c["rank"] + 1), F.lit("]")))
        return F.struct(F.greatest(done["at"], c["end"]).alias("at"), F.concat(done["text"], between, F.coalesce(mark, F.lit(""))).alias("text"))

    whole = F.aggregate(live, start, step, lambda done: F.concat(
        done["text"], F.substring(F.col(f"`{text_col}`"), done["at"] + 1, F.length(F.col(f"`{text_col}`")))))
    return judged.withColumn(text_col, F.when(F.size(live) > 0, whole).otherwise(F.col(f"`{text_col}`"))).select(
        *[F.col(new).alias(c) for c, new in names.items()])


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials of every document: counts of the fixed kinds, all spans as kind:start:end, and how many look live."""
    judged = judged_candidates(corpus(spark, root, "documents").select("doc_id", "source", "text"))
    kinds = F.array(*map(F.lit, KINDS))
    fixed = lambda c: c["rank"] < len(ALWAYS)
    listed = lambda found: F.array_join(F.transform(found, lambda c: F.concat_ws(
        ":", F.element_at(kinds, c["rank"] + 1), c["start"].cast("string"), c["end"].cast("string"))), ",")
    count = lambda rule: F.size(F.filter("candidates", rule)).cast("long")
    return judged.select(
        "doc_id", *[count(has_rank(k)).alias(f"n_{kind}") for k, kind in enumerate(ALWAYS)],
        F.sha2(listed(F.filter("candidates", fixed)).cast("binary"), 256).alias("base_sha256"),
        listed(F.filter("candidates", lambda c: fixed(c) | is_live(c))).alias("spans"),
        count(is_live).alias("n_live"), count(lambda c: ~is_live(c)).alias("n_example"))


ship_by_value(__name__)
