"""Near-duplicate vectors by cosine, from an iteratively refined neighbour graph.

NN-descent: every vector keeps a list of its nearest known neighbours, begun in
buckets of random half-spaces, and neighbours of neighbours are compared until
the lists hardly change.  Edges over the threshold link vectors into groups.
Where lists are full of links they are enlarged to the whole group, compared in
blocks, and new lists of neighbours outside the group are made until none of
these links.  Each round ends with an audit of the recall on a brute-force sample.
"""

from __future__ import annotations

import hashlib
import warnings

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.executors import ship_by_value
from lakeshore.llm.components import components
from lakeshore.llm.tables import arrow_schema, corpus, map_batches, staged
from lakeshore.operators.joins import broadcast_if_small

NEIGHBOURS = 10
# Vectors compared at once, about.
LEAF, BLOCK = 256, 1024
TREES = 8
# Further planes that cut an overfull bucket at a time, at most.
PLANES = 10
# The audit begins with so many vectors and takes more until ENOUGH of them link outside the large groups.
AUDITED, ENOUGH = 500, 100
# Vectors compared with all others in one pass of the audit, and about how many in all passes.
AUDIT_STEP, AUDIT_MOST = 8000, 16_000
# The search goes on until this recall, and fails if it ends below the other.
RECALL, LEAST_RECALL = 0.98, 0.9
# Lists have settled when a join changes less than this share of their entries.
SETTLED = 0.01
MAX_ROUNDS = 6
# Pivots whose neighbours one task compares in turn.
PIVOTS = 2000
EDGES = "item long, other long, cosine double"


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def vector_key(vector: list | None) -> int | None:
    """A hash shared by equal vectors; null for those that cannot link: null, empty, zero or not finite."""
    if not vector or None in vector:
        return None
    values = np.array(vector, float) + 0.0
    if not np.isfinite(values).all() or not values.any():
        return None
    return int.from_bytes(hashlib.blake2b(values.tobytes(), digest_size=8).digest(), "little", signed=True)


def link_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id and kept.

    Rows link when their cosine is at least ``threshold``.  ``n_links`` counts
    the other rows linked directly, ``component_id`` is the smallest vec_id
    reachable and ``kept`` marks the row that has it.  A vector that is null,
    empty, zero or holds null or non-finite values links with nothing, and
    vectors of different lengths do not link.  A warning tells if the recall on
    the audited sample stays below RECALL; below LEAST_RECALL an error is raised.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()

    def name(batch: pa.RecordBatch) -> dict:
        return {"vec_id": batch.column("vec_id"), "embedding": batch.column("embedding"),
                "item": list(map(vector_key, batch.column("embedding").to_pylist()))}

    rows = staged(map_batches(vectors.select("vec_id", F.col("embedding").cast("array<double>")), name,
                              f"vec_id {kind}, embedding array<double>, item long"), "vectors")
    items = staged(rows.where("item is not null").groupBy("item").agg(
        F.first("embedding").alias("vector"), F.count("item").alias("copies")).withColumn("group", F.col("item")), "distinct-vectors")
    total = items.count()
    graph = None
    for round_number in range(MAX_ROUNDS if total else 0):
        graph = _nearest(_bucket_neighbours(items, total, round_number), graph)
        graph = _settled(graph, items, total)
        groups = _linked_groups(graph, items, threshold, round_number)
        links = staged(_count_links(groups, items, threshold), "vector-links")
        recall = _recall(links, groups, items, total, threshold)
        if recall >= RECALL:
            break
    else:
        if total:
            message = f"{recall:.1%} of the links of the audited vectors were found, less than {RECALL:.0%}"
            if recall < LEAST_RECALL:
                raise RuntimeError(message)
            warnings.warn(message, stacklevel=2)
    if graph is None:
        links = rows.select("item", F.lit(0).alias("links")).where("false")
        groups = rows.select(F.col("item").alias("node"), F.col("item").alias("component")).where("false")
    grouped = (rows.where("item is not null").select("vec_id", "item").join(items.select("item", "copies"), "item").join(links, "item", "left")
               .join(groups.withColumnRenamed("node", "item"), "item", "left").select(
                   "vec_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "item").alias("group")))
    least = grouped.groupBy("group").agg(F.min("vec_id").alias("component_id"))
    alone = rows.where("item is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return grouped.join(least, "group").select("vec_id", "n_links", "component_id").unionByName(alone).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _linked_groups(graph: DataFrame, items: DataFrame, threshold: float, round_number: int) -> DataFrame:
    """Columns (node, component): items joined by links, also by those for which full lists have no room.

    A link that neither of its ends lists joins two items whose lists are full of
    links.  These items are compared again, each with those of other groups only,
    until no two groups link.
    """
    links = graph.where(F.col("cosine") >= threshold)
    full = staged(links.groupBy("item").count().where(F.col("count") >= NEIGHBOURS).select("item"), "full-lists")
    step = 0
    while True:
        groups = staged(components(links.select(F.col("item").alias("a"), F.col("other").alias("b"))), "vector-groups")
        step += 1
        some = items.drop("group").join(full, "item").join(groups.select(F.col("node").alias("item"), F.col("component").alias("group")), "item")
        some = staged(some, "full-items")
        if some.select("group").distinct().limit(2).count() < 2:
            return groups
        total = some.count()
        outside = _nearest(_bucket_neighbours(some, total, round_number + MAX_ROUNDS * step), None)
        outside = _settled(outside, some, total, graph)
        bridges = outside.where(F.col("cosine") >= threshold)
        if bridges.isEmpty():
            return groups
        links = links.unionByName(bridges)


def _nearest(found: DataFrame, graph: DataFrame | None) -> DataFrame:
    """The neighbour lists: the NEIGHBOURS best known neighbours of each item."""
    known = found if graph is None else found.unionByName(graph)
    best = Window.partitionBy("item").orderBy(F.desc("cosine"), "other")
    lists = known.groupBy("item", "other").agg(F.max("cosine").alias("cosine"))
    return staged(lists.withColumn("place", F.row_number().over(best)).where(F.col("place") <= NEIGHBOURS).drop("place"), "neighbours")


def _settled(graph: DataFrame, items: DataFrame, total: int, inside: DataFrame | None = None) -> DataFrame:
    """The neighbour lists after joins with the neighbours of neighbours have all but ceased to change them."""
    while True:
        better = _nearest(_neighbours_of_neighbours(graph, items, total, inside), graph)
        changed = better.join(graph, ["item", "other"], "left_anti").count()
        graph = better
        if changed <= SETTLED * total * NEIGHBOURS:
            return graph


def _edges(items: np.ndarray, groups: np.ndarray, rows: np.ndarray, least: np.ndarray | float = -2.0) -> dict:
    """Each row's best neighbours among ``rows`` of other groups whose cosine exceeds ``least``."""
    cosine = rows @ rows.T
    cosine[groups[:, None] == groups] = -3.0
    width = min(NEIGHBOURS, len(items) - 1)
    best = np.argpartition(-cosine, width - 1, axis=1)[:, :width] if width > 0 else np.empty((len(items), 0), int)
    values = np.take_along_axis(cosine, best, 1)
    row, place = np.nonzero(values > np.reshape(least, (-1, 1)))
    return {"item": items[row], "other": items[best[row, place]], "cosine": values[row, place]}


def _bucket_neighbours(items: DataFrame, total: int, round_number: int) -> DataFrame:
    """First neighbours, from buckets on one side of the same random planes.

    Overfull buckets are cut by further planes through their middle.  Only those
    that planes hardly part, as of parallel vectors, are cut into blocks by hash.
    """
    depth = max(0, int(np.ceil(np.log2(max(total, 1) / LEAF))))
    types = arrow_schema(EDGES)

    def place(batch: pa.RecordBatch) -> dict:
        lengths = batch.column("vector").value_lengths().to_numpy()
        codes = np.zeros((TREES, batch.num_rows), np.int64)
        for length in np.unique(lengths):
            some = np.flatnonzero(lengths == length)
            rows = unit_rows(batch.column("vector").take(pa.array(some)))
            for tree in range(TREES):
                planes = np.random.default_rng([round_number, tree, int(length)]).standard_normal((int(length), depth))
                codes[tree, some] = (rows @ planes > 0) @ (1 << np.arange(depth)) if depth else 0
        again = pa.array(np.tile(np.arange(batch.num_rows), TREES))
        return {"tree": np.repeat(np.arange(TREES), batch.num_rows), "length": np.tile(lengths, TREES), "code": codes.ravel(),
                "item": batch.column("item").take(again), "group": batch.column("group").take(again), "vector": batch.column("vector").take(again)}

    def compare(table: pa.Table) -> pa.Table:
        return pa.table(_edges(table.column("item").to_numpy(), table.column("group").to_numpy(), unit_rows(table.column("vector"))), schema=types)

    keys = ["tree", "length", "code"]
    placed = map_batches(items.select("item", "group", "vector"), place, "tree int, length int, code long, item long, group long, vector array<double>")
    placed, step = staged(placed.withColumn("held", F.lit(None).cast("long")), "vector-buckets"), 0
    buckets = None
    while True:
        sizes = staged(placed.groupBy(*keys, "held").count(), "bucket-sizes")
        sized = placed.drop("held").join(broadcast_if_small(sizes), keys)
        parted = F.col("held").isNull() | (F.col("count") < 0.9 * F.col("held"))
        overfull = (F.col("count") > BLOCK) & parted
        ready = sized.where(~overfull).drop("held")
        buckets = ready if buckets is None else buckets.unionByName(ready)
        if sizes.where(overfull).isEmpty():
            break
        placed, step = _cut_buckets(sized.where(overfull).drop("held"), keys, [round_number, step]), step + 1
    parts = F.ceil(F.col("count") / BLOCK)
    return (buckets.withColumn("part", F.pmod(F.xxhash64("item", "tree"), parts))
            .groupBy(*keys, "part").applyInArrow(compare, EDGES))


def _cut_buckets(placed: DataFrame, keys: list[str], seed: list[int]) -> DataFrame:
    """``placed`` with the code of each bucket's parts between random planes through its middle; ``held`` is its former size."""
    names = placed.columns

    def project(batch: pa.RecordBatch) -> dict:
        tree, length = (batch.column(c).to_numpy() for c in ("tree", "length"))
        marks = np.zeros((batch.num_rows, PLANES))
        for t, n in set(zip(tree.tolist(), length.tolist(), strict=True)):
            some = np.flatnonzero((tree == t) & (length == n))
            planes = np.random.default_rng([*seed, t, n, 1]).standard_normal((n, PLANES))
            marks[some] = unit_rows(batch.column("vector").take(pa.array(some))) @ planes
        return {c: batch.column(c) for c in names} | {"marks": list(marks)}

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.schema.fields)
    marked = staged(map_batches(placed, project, f"{schema}, marks array<double>"), "overfull-buckets")
    middles = staged(marked.groupBy(keys).agg(F.array(*[F.avg(F.col("marks")[k]) for k in range(PLANES)]).alias("middle")), "bucket-middles")
    needed = F.ceil(F.log2(F.col("count") / LEAF))
    sides = [F.when((needed > k) & (F.col("marks")[k] > F.col("middle")[k]), 1 << k).otherwise(0) for k in range(PLANES)]
    return marked.join(broadcast_if_small(middles), keys).withColumn("code", F.xxhash64("code", *sides)).withColumnRenamed(
        "count", "held").drop("marks", "middle")


def _neighbours_of_neighbours(graph: DataFrame, items: DataFrame, total: int, inside: DataFrame | None = None) -> DataFrame:
    """Pairs with a common neighbour, in either direction, that improve a list; ``inside`` has further neighbours."""
    types = arrow_schema(EDGES)
    worst = graph.groupBy("item").agg(F.when(F.count("item") >= NEIGHBOURS, F.min("cosine")).otherwise(-2.0).alias("worst"))
    near = graph if inside is None else graph.unionByName(inside)
    forward = near.select(F.col("item").alias("pivot"), F.col("other").alias("item"))
    around = forward.unionByName(forward.select(F.col("item").alias("pivot"), F.col("pivot").alias("item"))).distinct()
    degree = around.groupBy("pivot").count()
    # A vector that very many others name as neighbour is several pivots.
    around = around.join(degree, "pivot").withColumn("part", F.pmod(F.xxhash64("item"), F.ceil(F.col("count") / BLOCK))).drop("count")
    known = items.select("item", F.col("group").alias("own"), "vector").join(worst, "item", "left").fillna(-2.0, ["worst"])
    group: Column = F.pmod(F.xxhash64("pivot", "part"), F.lit(-(-total // PIVOTS)))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("pivot", "ascending"), ("part", "ascending")])
        pivot, part, item, own = (table.column(c).to_numpy() for c in ("pivot", "part", "item", "own"))
        bounds = np.flatnonzero(np.concatenate(([True], (pivot[1:] != pivot[:-1]) | (part[1:] != part[:-1]), [True])))
        least, vectors = table.column("worst").to_numpy(), table.column("vector").combine_chunks()
        found = []
        for a, b in zip(bounds, bounds[1:]):
            if b - a > 1:
                found.append(_edges(item[a:b], own[a:b], unit_rows(vectors[a:b]), least[a:b]))
        columns = {c: np.concatenate([f[c] for f in found]) if found else [] for c in types.names}
        return pa.table(columns, schema=types).group_by(["item", "other"]).aggregate([("cosine", "max")]).rename_columns(types.names)

    return around.join(known, "item").withColumn("group", group).groupBy("group").applyInArrow(compare, EDGES)


def _count_links(groups: DataFrame, items: DataFrame, threshold: float) -> DataFrame:
    """Columns (item, links): rows linked with each item, comparing all of its group block by block."""
    members = groups.select(F.col("node").alias("item"), F.col("component").alias("group")).join(items.drop("group"), "item")
    sizes = groups.groupBy(F.col("component").alias("group")).agg(F.ceil(F.count("node") / BLOCK).alias("blocks"))
    blocks = members.join(sizes, "group").withColumn("own", F.pmod(F.xxhash64("item"), F.col("blocks")))
    each = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    spread = each.select("group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "item", "vector", "copies")
    types = arrow_schema("item long, links long")

    def count(table: pa.Table) -> pa.Table:
        own, item, copies = (table.column(c).to_numpy() for c in ("own", "item", "copies"))
        rows, low, high = unit_rows(table.column("vector")), table.column("low")[0].as_py(), table.column("high")[0].as_py()
        a, b = np.flatnonzero(own == low), np.flatnonzero(own == high)
        linked = rows[a] @ rows[b].T >= threshold
        if low == high:
            np.fill_diagonal(linked, False)
            return pa.table({"item": item[a], "links": linked @ copies[b]}, schema=types)
        return pa.table({"item": item[np.concatenate((a, b))], "links": np.concatenate((linked @ copies[b], copies[a] @ linked))}, schema=types)

    return spread.groupBy("group", "low", "high").applyInArrow(count, "item long, links long").groupBy("item").agg(F.sum("links").alias("links"))


def _recall(links: DataFrame, groups: DataFrame, items: DataFrame, total: int, threshold: float) -> float:
    """Mean share of its links that the graph found for a vector, over audited vectors that have links.

    Vectors in groups of over BLOCK and all others are averaged apart, and the
    lower mean counts.  More vectors are audited until ENOUGH of the others have
    links, or about AUDIT_MOST were, so the audit's work grows no faster than the
    table.  A warning tells if the mean then rests on fewer.
    """
    large = groups.groupBy("component").count().where(F.col("count") > BLOCK).select("component", F.lit(True).alias("large"))
    large = staged(groups.join(large, "component").select(F.col("node").alias("item"), "large"), "large-groups")
    drawn = staged(items.select("item", "vector").join(large, "item", "left").fillna(False, ["large"]).withColumn(
        "draw", F.pmod(F.xxhash64("item"), F.lit(1 << 40)) / float(1 << 40)), "audit-order")
    sums, start, size = {False: [0.0, 0], True: [0.0, 0]}, 0.0, AUDITED
    while start < min(1, AUDIT_MOST / total) and sums[False][1] < ENOUGH:
        end = start + size / total
        # Members of large groups are audited in the first pass only.
        sample = drawn.where((F.col("draw") >= start) & (F.col("draw") < end) & (~F.col("large") | F.lit(start == 0))).drop("draw")
        true = _true_links(sample.toArrow(), items, threshold)
        share = F.coalesce("links", F.lit(0)) / F.col("true_links")
        for row in true.where("true_links > 0").join(links, "item", "left").join(large, "item", "left").groupBy(
                F.coalesce("large", F.lit(False)).alias("large")).agg(F.sum(share).alias("found"), F.count("item").alias("n")).collect():
            sums[row["large"]][0] += row["found"]
            sums[row["large"]][1] += row["n"]
        start, size = end, min(2 * size, AUDIT_STEP)
    if start < 1 and sums[False][1] < ENOUGH:
        warnings.warn(f"The recall of links outside large groups rests on {sums[False][1]} vectors", stacklevel=2)
    return min((found / n for found, n in sums.values() if n), default=1.0)


def _true_links(sample: pa.Table, items: DataFrame, threshold: float) -> DataFrame:
    """Columns (item, true_links): rows linked with each item of ``sample``, compared with all vectors."""
    queries = {}
    for length in set(pc.list_value_length(sample.column("vector")).to_pylist()):
        some = sample.filter(pc.equal(pc.list_value_length(sample.column("vector")), length))
        queries[length] = some.column("item").to_numpy(), unit_rows(some.column("vector"))
    shared = items.sparkSession.sparkContext.broadcast(queries)

    def compare(batch: pa.RecordBatch) -> dict:
        lengths, item = batch.column("vector").value_lengths().to_numpy(), batch.column("item").to_numpy()
        copies, found = batch.column("copies").to_numpy(), [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for length, (ids, rows) in shared.value.items():
            some = np.flatnonzero(lengths == length)
            if len(some):
                near = rows @ unit_rows(batch.column("vector").take(pa.array(some))).T >= threshold
                true = (near & (ids[:, None] != item[some])) @ copies[some]
                found.append((ids[true > 0], true[true > 0]))
        return {"item": np.concatenate([f[0] for f in found]), "true_links": np.concatenate([f[1] for f in found])}

    return map_batches(items, compare, "item long, true_links long").groupBy("item").agg(F.sum("true_links").alias("true_links"))


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Links, groups and representatives of all embeddings."""
    return link_vectors(corpus(spark, root, "embeddings"))


ship_by_value(__name__)
