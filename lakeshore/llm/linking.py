"""Find the links of a similarity join from shared keys, without forming the pairs inside large groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.components import components
from lakeshore.llm.tables import staged
from lakeshore.operators.joins import broadcast_if_small

# A mark packs this many counts into one number, a byte each.  Counts end at 255, which never adds to a difference.
COUNTS = 8
# Few rows are sent to the tasks, so that the large side of their join is not shuffled.
FEW_BYTES = 8 * 1024 * 1024
# Items of a key that are compared with each other at once; where more share one, representatives first put them into groups.
CROWD = 500


def counts(mark: Column) -> list[Column]:
    return [F.shiftright(mark, 8 * k).bitwiseAND(F.lit(255)) for k in range(COUNTS)]


def packed(name: str) -> Column:
    """The counts in the columns ``name``_0 and so on as one mark."""
    mark = F.lit(0).cast("long")
    for k in range(COUNTS):
        mark = mark.bitwiseOR(F.shiftleft(F.col(f"{name}_{k}"), 8 * k))
    return mark.alias(name)


def differ_by(low: list[Column], high: list[Column], other_low: list[Column], other_high: list[Column]) -> Column:
    """The least number of edits between two things whose counts lie within these bounds.

    An edit adds one to a count at most, and takes one from a count at most.
    """
    def excess(lows: list[Column], highs: list[Column]) -> Column:
        return sum((F.greatest(a - b, F.lit(0)) for a, b in zip(lows, highs, strict=True)), F.lit(0))

    return F.greatest(excess(low, other_high), excess(other_low, high))


def shared_keys(postings: DataFrame) -> DataFrame:
    """Rows of ``postings`` that may lead to a link, with the smallest and greatest item of their key.

    ``postings`` has key, item, and what ``classes`` needs to know of these: the item's size n, its mark, ``upto``,
    the greatest size of an item that could be similar if this were the first key they share, and ``earlier``, the
    key that comes before this one among those of the item.  The keys of all items stand in one order; the first key
    of an item has the item itself there.
    """
    ends = _ends(postings, F.struct("item", "n", "mark"), F.min("n").alias("least"), F.max("upto").alias("most"), F.count("item").alias("items")).where("low.item != high.item")
    return staged(postings.join(ends, "key").where("upto >= least and n <= most").drop("least", "most").distinct(), "shared-keys")


def _ends(postings: DataFrame, item: Column, *more: Column) -> DataFrame:
    return postings.groupBy("key").agg(F.min(item).alias("low"), F.max(item).alias("high"), *more)


def classes(postings: DataFrame, verify: Callable[[DataFrame], DataFrame], fits: Callable[[Column, Column], Column],
            edits: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """Columns (node, component): items joined by links, each under the smallest item it reaches.

    ``postings`` comes from ``shared_keys``; any two similar items share a
    key that allows both sizes.  ``fits`` says whether two sizes can belong to
    similar items, and ``verify`` keeps the similar ones of distinct pairs (x, y).
    Where many different items share a key, marks keep most of their pairs from being
    formed: similar items differ by at most ``edits`` of their sizes, which must not fall as sizes grow.

    Each item is first compared with the two ends of its keys, which connects
    most copies of one thing.  Keys of many items that are still in several groups get
    other representatives, drawn by hash, as long as that closes many keys.  Then
    all pairs that share a key and lie in different groups are compared, so no
    missing link can join two groups.  Items that share many keys meet only where
    the keys before differ, which the first key that they share always allows.
    """
    def likely(n: Column, mark: Column, m: Column, other: Column) -> Column:
        if edits is None:
            return fits(n, m)
        return fits(n, m) & (differ_by(counts(mark), counts(mark), counts(other), counts(other)) <= edits(n, m))

    def grouped(rows: DataFrame) -> DataFrame:
        named = rows.join(broadcast_if_small(groups, FEW_BYTES), "item", "left")
        return named.withColumn("group", F.coalesce("component", "item")).drop("component")

    crowded = postings.where(F.col("items") > CROWD).drop("low", "high", "items")
    open_keys, links, compared, before = postings, None, None, None
    while True:
        ends = open_keys.select("item", "n", "mark", F.explode(F.array("low", "high")).alias("end"))
        heads = _distinct(ends.where(likely(F.col("n"), F.col("mark"), F.col("end.n"), F.col("end.mark"))).select("item", F.col("end.item").alias("other")))
        heads = staged(heads if compared is None else heads.join(compared, ["x", "y"], "left_anti"), "heads")
        found = staged(verify(heads), "links")
        links = found if links is None else links.unionByName(found)
        compared = heads if compared is None else compared.unionByName(heads)
        groups = staged(components(links.toDF("a", "b")).toDF("item", "component"), "groups")
        # The next representatives: those of the smallest and greatest group, and any of its items.
        drawn = F.struct(F.xxhash64("group", F.lit(str(before))), F.xxhash64("item", F.lit(str(before))), "item", "n", "mark")
        ends = _ends(grouped(crowded), drawn, F.min("group").alias("first"), F.max("group").alias("last")).where("first != last")
        ends = ends.select("key", *[F.struct(*[F.col(f"{end}.{c}") for c in ("item", "n", "mark")]).alias(end) for end in ("low", "high")])
        open_keys = staged(grouped(crowded).join(ends, "key"), "open-keys")
        after = open_keys.select("key", "group").distinct().count()
        if not after or before is not None and after > 0.7 * before:
            break
        before = after

    keyed = grouped(postings.drop("low", "high", "items"))
    # Groups of one key are put together by the shuffle that their join needs.
    bounds = [] if edits is None else [f(c).alias(f"{name}_{k}") for name, f in (("least", F.min), ("most", F.max)) for k, c in enumerate(counts(F.col("mark")))]
    bounds += [f(c).alias(f"{name}_{c}") for name, f in (("least", F.min), ("most", F.max)) for c in ("item", "earlier")]
    parts = keyed.repartition("key").groupBy("key", "group").agg(F.min("n").alias("low"), F.max("n").alias("high"), F.max("upto").alias("upto"), *bounds)
    only = [F.when(F.col(f"least_{c}") == F.col(f"most_{c}"), F.col(f"least_{c}")).alias(c) for c in ("item", "earlier")]
    parts = parts.select("key", "group", "low", "high", "upto", *only, *[] if edits is None else [packed("least"), packed("most")])
    a, b = parts.alias("a"), parts.alias("b")
    near = ~F.coalesce(F.col("a.earlier") == F.col("b.earlier"), F.lit(False))
    near &= (F.col("a.low") <= F.col("b.upto")) & (F.col("b.low") <= F.col("a.upto"))
    near &= fits(F.col("a.high"), F.col("b.low")) | fits(F.col("b.high"), F.col("a.low")) | (
        (F.col("a.low") <= F.col("b.high")) & (F.col("b.low") <= F.col("a.high")))
    if edits is not None:
        near &= differ_by(*[counts(F.col(f"{side}.{name}")) for side in "ab" for name in ("least", "most")]) <= edits(F.col("a.high"), F.col("b.high"))
    pairs = staged(a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.group") < F.col("b.group")) & near).select(
        F.col("a.key").alias("key"), F.col("a.group").alias("group"), F.col("b.group").alias("to"),
        F.col("a.item").alias("item"), F.col("b.item").alias("other")), "group-pairs")
    # Groups with one item each in a key are a pair of items already.
    single = F.col("item").isNotNull() & F.col("other").isNotNull()
    wide = pairs.where(~single).select("key", "group", "to")
    others = keyed.select("key", F.col("group").alias("to"), F.col("item").alias("other"), F.col("n").alias("m"), F.col("upto").alias("other_upto"),
                          F.col("mark").alias("other_mark")).join(broadcast_if_small(wide.select("key", "to").distinct(), FEW_BYTES), ["key", "to"], "left_semi")
    across = broadcast_if_small(wide, FEW_BYTES).join(keyed, ["key", "group"]).join(others, ["key", "to"]).where(
        likely(F.col("n"), F.col("mark"), F.col("m"), F.col("other_mark")) & (F.col("m") <= F.col("upto")) & (F.col("n") <= F.col("other_upto")))
    missed = _distinct(across.select("item", "other").unionByName(pairs.where(single).select("item", "other")))
    return components(links.unionByName(verify(missed.join(compared, ["x", "y"], "left_anti"))).toDF("a", "b"))


def _distinct(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("item", "other").alias("x"), F.greatest("item", "other").alias("y")).where("x != y").distinct()
