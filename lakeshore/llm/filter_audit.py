"""How document filters interact: what each one removes in every order of applying them.

Documents are first counted by the set of filters they fail (a mask), so the
enumeration of orders works on a few cells for each part of the corpus, however
many documents there are.  A recursive query then extends every prefix of
filters by each unused one and reads that step's figures off the cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.tables import corpus, staged

WORD_BREAK = r"[\x20\x09-\x0D]+"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
SYMBOLS = r"[#$%&*|]"

# Each level of the recursion adds one unused filter to every prefix; the cells say what that step does.
# LIMIT ALL lifts the row limit that Spark sets for recursions: levels end with the filters.
PREFIXES = """
WITH RECURSIVE prefixes (part, prefix, applied, letter, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost) AS (
  SELECT part, '', 0, '', 0, 0L, 0L, 0L, 0L, 0L, 0L FROM {cells}
  UNION ALL
  SELECT p.part, concat(p.prefix, f.letter), p.applied | f.bit, f.letter, p.step + 1,
    aggregate(filter(c.cells, x -> x.mask & (p.applied | f.bit) = 0).docs, 0L, (a, n) -> a + n),
    aggregate(filter(c.cells, x -> x.mask & (p.applied | f.bit) = f.bit).docs, 0L, (a, n) -> a + n),
    aggregate(filter(c.cells, x -> x.mask & f.bit != 0 AND x.mask & p.applied != 0).docs, 0L, (a, n) -> a + n),
    aggregate(filter(c.cells, x -> x.mask = f.bit).docs, 0L, (a, n) -> a + n),
    aggregate(filter(c.cells, x -> x.mask & (p.applied | f.bit) = f.bit).good, 0L, (a, n) -> a + n),
    aggregate(filter(c.cells, x -> x.mask & (p.applied | f.bit) = f.bit).toxic, 0L, (a, n) -> a + n)
  FROM prefixes p JOIN {cells} c ON c.part = p.part
    LATERAL VIEW inline(transform(sequence(1, length({letters})), k -> struct(substr({letters}, k, 1), shiftleft(1, k - 1)))) f AS letter, bit
  WHERE p.applied & f.bit = 0
)
SELECT * FROM prefixes WHERE step > 0 LIMIT ALL
"""
FIGURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def audit_orders(marked: DataFrame, letters: str) -> DataFrame:
    """The figures of every step of every order of the filters ``letters``, for each part.

    ``marked`` has one row per document: part (not null), mask (the k-th bit is
    set if the document fails the k-th filter), good and toxic (booleans).  All
    counts are documents of the part: kept after the step, removed by it,
    redundant (failing its filter, but removed earlier), unique_fails (failing
    this filter only), good_lost and toxic_lost (removed by it).  ``shapley`` adds
    up what the filter removes over all orders.  Without documents there are no rows.
    """
    spark = marked.sparkSession
    counted = marked.groupBy("part", "mask").agg(F.count(F.lit(1)).alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    cells = staged(counted.groupBy("part").agg(F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("cells")), "mask-cells")
    steps = staged(spark.sql(PREFIXES, cells=cells, letters=letters), "filter-prefixes")
    count = len(letters)
    # (count - step)! orders begin with a prefix of that many steps.
    shares = steps.groupBy("part", "letter").agg(F.sum(F.col("removed") * F.factorial(F.lit(count) - F.col("step"))).alias("shapley"))
    orders = steps.where(F.col("step") == count).select("part", F.col("prefix").alias("filter_order"), F.explode(F.sequence(F.lit(1), F.lit(count))).alias("at"))
    orders = orders.withColumn("prefix", F.col("filter_order").substr(F.lit(1), F.col("at"))).drop("at")
    return orders.join(steps, ["part", "prefix"]).join(shares, ["part", "letter"]).select("part", "filter_order", "step", *FIGURES, "shapley")


def text_failures(text: Column) -> Column:
    """Bits of the rules a text fails: 1 few words, 2 few distinct words, 4 many capitals, 8 holds symbols."""
    words = F.array_remove(F.split(text, WORD_BREAK), "")
    count = F.size(words)
    rules = [
        count < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * count,
        100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > MAX_CAPITAL_PERCENT * F.length(text),
        text.rlike(SYMBOLS),
    ]
    return sum((F.when(rule, 1 << k).otherwise(0) for k, rule in enumerate(rules)), F.lit(0))


def mark_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs``: part (its source), mask, good and toxic, for ``audit_orders``.

    Beside the rules on the text itself, bit 16 marks a text that a row with a
    smaller doc_id also has.  Null texts count as empty, null sources as ''.  A row
    without doc_id repeats nothing and has no labels.  If labels repeat a doc_id,
    one that is set counts.
    """
    text = F.coalesce("text", F.lit(""))
    rows = staged(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
                              text_failures(text).alias("failed")), "text-failures")
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    # Both joins have doc_id in their key, so neither a text with many copies nor a large source meets in one task.
    known = rows.where("doc_id is not null").join(first, ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
    repeated = F.when(F.col("first"), 0).otherwise(16)
    known = known.select("part", (F.col("failed") + repeated).alias("mask"), F.coalesce("good", F.lit(False)).alias("good"),
                         F.coalesce("toxic", F.lit(False)).alias("toxic"))
    unknown = rows.where("doc_id is null").select("part", F.col("failed").alias("mask"), F.lit(False).alias("good"), F.lit(False).alias("toxic"))
    return known.unionByName(unknown)


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """Figures of the five document filters A to E in all 120 orders, for every source."""
    return audit_orders(mark_documents(corpus(spark, root, "documents"), corpus(spark, root, "labels")), "ABCDE")
