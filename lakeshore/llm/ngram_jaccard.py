"""Exact Jaccard join of documents on their word shingles.

A size-aware heavy-light join.  Shingles are ordered from rare to frequent, so
two similar sets must share shingles near the front of both.  Small sets emit
fixed-size subsets of that front as keys, large sets look up the inverted list
of each shingle in it; the size that parts them is the one of least cost.  The
place of a key in the set bounds what two sets can share behind it, which rules
out most pairs of copies that differ too much.

Work stays in proportion to the input where thousands of copies share a key:
every set is first compared with two representatives of its key, and only sets
that are in different groups after that are compared with each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.executors import ship_by_value
from lakeshore.llm.linking import classes, shared_keys
from lakeshore.llm.tables import corpus, map_batches, staged, summed
from lakeshore.llm.words import BASE, mix, shingles
from lakeshore.operators.joins import broadcast_if_small

# Shingle frequencies are counted in this many hash buckets (a table of fixed
# size).  They only order the shingles: results do not depend on collisions.
BUCKET_BITS = 20
# Shingles in a key of a small set.
SUBSET = 2
# Sets above this size are never cheaper as subsets.
MAX_SMALL = 200
# Cost of a key, which is written, shuffled and sorted (about 20 microseconds), in entries of a list, of which
# only two numbers are compared.
KEY_COST = 100


def jaccard_classes(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id, ``n_shingles`` and ``component_id``.

    Two documents link when 100 * |A and B| >= ``percent`` * |A or B| over their
    distinct ``size``-word shingles (A-Z as a-z; a shorter text is one shingle).
    ``component_id`` is the smallest id reachable over links.  Null, empty and
    blank texts have no shingles and link with nothing.  Rows that repeat an id
    count as separate documents; a null id never names a component of others.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = _frequencies(texts, size)
    # What a bucket holds beyond the mean are the texts that share its most frequent shingle.
    frequency = docs.sparkSession.sparkContext.broadcast(np.maximum(counts - int(counts.mean()), 0).astype(np.int32))
    sets = staged(_sets(texts, size, percent, frequency), "jaccard-sets")
    postings = shared_keys(staged(_postings(texts, size, percent, frequency, _boundary(sets, percent)), "jaccard-keys"))
    sources = sets.where("id is not null").groupBy(F.col("set").alias("item")).agg(F.min("id").alias("id"))
    profiles = staged(sets.where("n > 0").select(F.col("set").alias("item"), "profile").distinct(), "jaccard-profiles")

    def verify(pairs: DataFrame) -> DataFrame:
        likely = staged(_likely(pairs, profiles, percent), "jaccard-likely")
        items = likely.select(F.explode(F.array("x", "y")).alias("item")).distinct()
        wanted = staged(items.join(sources, "item"), "jaccard-wanted")
        return _verified(likely, _members(texts, wanted, size), percent)

    fits = lambda n, m: (n * 100 >= m * percent) & (m * 100 >= n * percent)
    groups = classes(postings, verify, fits)
    grouped = sets.join(groups, F.col("set") == F.col("node"), "left").select("id", "n", F.coalesce("component", "set").alias("group"))
    least = grouped.where("n > 0").groupBy("group").agg(F.min("id").alias("least"))
    linked = grouped.where("n > 0").join(least, "group").select("id", "n", F.col("least").alias("component_id"))
    return linked.unionByName(grouped.where("n = 0").select("id", "n", F.col("id").alias("component_id"))).select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id")


def _frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """How many texts hold a shingle of each hash bucket."""

    def count(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for text in batch.column("text"):
            total[np.unique(_bucket(shingles(text.as_py(), size)))] += 1

    return summed(texts.select("text"), count, 1 << BUCKET_BITS)


def _bucket(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _overlap(n, percent: int):
    """Shingles that a set of ``n`` shares at least with any set it links with."""
    return (n * percent + 99) // 100


def _front(found: np.ndarray, count: int, frequency: np.ndarray) -> np.ndarray:
    """The ``count`` rarest shingles of a set; hashes decide between equal frequencies."""
    often = frequency[_bucket(found)]
    return found[np.lexsort((found, often))[:count]]


def _set_id(found: np.ndarray) -> int:
    return int(mix(np.array([np.sum(mix(found + np.uint64(1))) + np.uint64(len(found))])).view(np.int64)[0])


def _sets(texts: DataFrame, size: int, percent: int, frequency) -> DataFrame:
    """Per row: the set's hash and size, its shingles counted by hash range, and the cost of looking up its lists."""

    def describe(batch: pa.RecordBatch) -> dict:
        ids, counts, profiles, costs = [], [], [], []
        for text in batch.column("text"):
            found = shingles(text.as_py(), size)
            n = len(found)
            ids.append(_set_id(found))
            counts.append(n)
            profiles.append(np.minimum(np.bincount((found >> np.uint64(57)).astype(np.int64), minlength=128), 32767).astype(np.int16))
            cost = 0.0
            if 1 < n <= MAX_SMALL:
                front = _front(found, n - _overlap(n, percent) + 1, frequency.value)
                # Lists further back can only hold smaller sets that are similar.
                looked_up = front[:n - _overlap(2 * n, percent) * 100 // (100 + percent) + 1]
                cost = float(KEY_COST * len(front) + frequency.value[_bucket(looked_up)].sum())
            costs.append(cost)
        return {"id": batch.column("id"), "set": ids, "n": counts, "profile": profiles, "scan_cost": costs}

    return map_batches(texts, describe, f"id {texts.schema['id'].dataType.simpleString()}, set long, n long, profile array<smallint>, scan_cost double")


def _boundary(sets: DataFrame, percent: int) -> int:
    """The set size from which looking up lists costs less than emitting subsets."""
    sizes = sets.where(F.col("n").between(2, MAX_SMALL)).groupBy("n").agg(F.count("n").alias("sets"), F.sum("scan_cost").alias("scan"))
    best, boundary, saved = 0.0, 2, 0.0
    for row in sorted(sizes.collect()):
        front = row["n"] - _overlap(row["n"], percent) + SUBSET
        saved += row["scan"] - KEY_COST * row["sets"] * front * (front - 1) / 2
        if saved > best:
            best, boundary = saved, row["n"] + 1
    return boundary


def _postings(texts: DataFrame, size: int, percent: int, frequency, boundary: int) -> DataFrame:
    """Postings (see ``shared_keys``): subset keys of small sets, single shingles of sets that can link with a large one.

    Where a key holds the first shingles that two sets share, they share no more
    than those and what follows them in either set.  ``upto`` is the greatest
    size of another set for which that is enough.
    """

    def emit(batch: pa.RecordBatch) -> dict:
        keys, shared, ids, sizes, times = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [], [], []
        for text in batch.column("text"):
            found = shingles(text.as_py(), size)
            n = len(found)
            if n * 100 < (n + 1) * percent:  # only equal sets reach the threshold
                continue
            overlap, count = _overlap(n, percent), 0
            if n < boundary:
                front = _front(found, n - overlap + SUBSET, frequency.value)
                i, j = np.triu_indices(len(front), 1)
                keys.append(mix(front[i] * np.uint64(BASE) + front[j]))
                shared.append(n - j - 1 + SUBSET)
                count += len(i)
            if n >= _overlap(boundary, percent) or overlap < SUBSET:
                front = _front(found, n - overlap + 1, frequency.value)
                keys.append(front)
                shared.append(n - np.arange(len(front)))
                count += len(front)
            ids.append(_set_id(found))
            sizes.append(n)
            times.append(count)
        times = np.array(times, np.int64)
        n, items, found = np.repeat(np.array(sizes, np.int64), times), np.repeat(np.array(ids, np.int64), times), np.concatenate(keys).view(np.int64)
        # Keys were listed from rare to frequent shingles, which is one order for all sets.
        earlier, begins = np.roll(found, 1), (np.cumsum(times) - times)[times > 0]
        earlier[begins] = items[begins]
        return {"key": found, "item": items, "n": n, "upto": np.concatenate(shared) * (100 + percent) // percent - n, "earlier": earlier}

    return map_batches(texts.select("text"), emit, "key long, item long, n int, upto int, earlier long").withColumn("mark", F.lit(0).cast("long"))


def _likely(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Pairs that can reach the threshold: two sets share at most the smaller count of each hash range.

    This spares reading the shingles of most pairs.  A count that reached its
    type's limit bounds nothing, so such pairs stay.
    """
    both = pairs.join(profiles.toDF("x", "p"), "x").join(profiles.toDF("y", "q"), "y")
    total = lambda column: F.aggregate(column, F.lit(0), lambda done, k: done + k.cast("int"))
    common = total(F.zip_with("p", "q", lambda a, b: F.least(a, b)))
    full = (F.array_max("p") == 32767) | (F.array_max("q") == 32767)
    return both.where(full | (common * 100 >= (total(F.col("p")) + total(F.col("q")) - common) * percent)).select("x", "y")


def _members(texts: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """Shingles of the ``wanted`` sets (item, id), each read from one document."""

    def collect(batch: pa.RecordBatch) -> dict:
        found = [shingles(text.as_py(), size) for text in batch.column("text")]
        return {"item": batch.column("item"), "own": list(map(_set_id, found)), "shingles": [f.view(np.int64) for f in found]}

    rows = map_batches(texts.join(broadcast_if_small(wanted), "id").select("item", "text"), collect, "item long, own long, shingles array<long>")
    return rows.where("own = item").drop("own")


def _verified(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` (x, y) of sets that reach the threshold."""
    left = members.select(F.col("item").alias("x"), F.col("shingles").alias("p"))
    right = members.select(F.col("item").alias("y"), F.col("shingles").alias("q"))
    common, both = F.col("common"), F.col("both")
    return (pairs.join(left, "x").join(right, "y")
            .select("x", "y", F.size(F.array_intersect("p", "q")).alias("common"), (F.size("p") + F.size("q")).alias("both"))
            .where(common * 100 >= (both - common) * percent).select("x", "y").distinct())


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-identical documents: four-word shingles, similarity of 0.85 or more."""
    return jaccard_classes(corpus(spark, root, "documents"), size=4, percent=85)


ship_by_value(__name__)
