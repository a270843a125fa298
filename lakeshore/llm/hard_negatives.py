"""Hard negatives for contrastive training: other-label rows that score close to an anchor's positives.

Rows lie in blocks of bounded size, ordered by label and length, and every
anchor visits the blocks that can hold an answer.  Within a block, rows of one
label and similar length form a bucket with a sorted list for each coordinate.
A score that must be reached bounds the angle between anchor and row, and with
it the values a row may have in the anchor's largest coordinates; only rows
inside all these ranges have their score computed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.executors import ship_by_value
from lakeshore.llm.tables import arrow_schema, map_batches, staged
from lakeshore.operators.latest import first_n_per_key

SCALE = 256
LARGEST = 1 << 26          # scaled components beyond this are cut to it, so the scores of up to 2,048 of them fit a long
BLOCK_ROWS = 16_384
ANCHORS_AT_ONCE = 8_192
FOCUS = 4                  # coordinates whose lists are intersected
SHORTER = 0.9              # a bucket's shortest row has at least this share of the longest one's length
FEW = 64                   # buckets of fewer rows are scored without looking at their lists


def whole_vectors(rows: DataFrame) -> DataFrame:
    """Columns vec_id, label, vector (int32 values as binary) and length of the rows that take part.

    Null ids, labels and vectors, and vectors with a null or non-finite component, take no part.  If an id
    repeats, its row with the smallest label, then vector, counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid = rows.where("vec_id is not null and label is not null and embedding is not null").where(finite)

    def scaled(batch: pa.RecordBatch) -> dict:
        column = batch.column("embedding")
        values = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(float)).clip(-LARGEST, LARGEST)
        ends = np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))
        squares = np.concatenate(([0.0], np.cumsum(values * values)))
        offsets = np.concatenate(([0], ends))
        vectors = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(values.astype(np.int32))])
        return {"vec_id": batch.column("vec_id"), "label": batch.column("label"), "vector": vectors,
                "length": np.sqrt(squares[offsets[1:]] - squares[offsets[:-1]])}

    kinds = {name: kind for name, kind in valid.dtypes}
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, vector binary, length double"
    points = map_batches(valid.select("vec_id", "label", "embedding"), scaled, schema)
    least = points.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "length")).alias("row"))
    return least.select("vec_id", "row.*")


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """The vectors as rows; shorter ones end with zeros."""
    rows = [np.frombuffer(v.as_buffer(), np.int32) for v in vectors]
    out = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for k, row in enumerate(rows):
        out[k, :len(row)] = row
    return out


class Bucket:
    """Rows of one label and similar length, with their coordinates in sorted lists."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.vectors, self.longest = ids, vectors, float(lengths.max())
        self.floats = vectors.astype(float)
        # Sums below 2^53 are exact in floating point, where the product is fast.
        self.exact = float(np.abs(vectors).max(initial=0)) if vectors.size else 0.0
        self.lists = None
        if len(ids) >= FEW and self.longest:
            self.units = self.floats / np.maximum(lengths, 1e-300)[:, None]
            self.order = np.argsort(self.units, axis=0)
            self.lists = np.take_along_axis(self.units, self.order, axis=0)

    def scores(self, at: np.ndarray | slice, anchor: np.ndarray) -> np.ndarray:
        width = min(len(anchor), self.vectors.shape[1])
        anchor = anchor[:width]
        if width * self.exact * float(np.abs(anchor).max(initial=0)) < 1 << 53:
            return (self.floats[at, :width] @ anchor.astype(float)).astype(np.int64)
        return self.vectors[at, :width] @ anchor

    def head(self, anchor: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` rows with the best values in the anchor's largest coordinate."""
        largest = int(np.abs(anchor[:self.lists.shape[1]]).argmax())
        return self.order[-count:, largest] if anchor[largest] > 0 else self.order[:count, largest]

    def feasible(self, anchor: np.ndarray, length: float, least: float) -> np.ndarray | slice:
        """Rows that may reach the score ``least`` (a superset)."""
        if self.lists is None or least <= 0 or not length:
            return slice(None)
        cosine = least / (length * self.longest)
        if cosine > 1 + 1e-9:
            return np.empty(0, np.int64)
        angle = np.arccos(min(cosine, 1.0)) + 1e-6
        unit = anchor[:self.lists.shape[1]] / length
        focus = np.argsort(-np.abs(unit))[:FOCUS]
        own = np.arccos(np.clip(unit[focus], -1, 1))
        low, high = np.cos(np.minimum(own + angle, np.pi)), np.cos(np.maximum(own - angle, 0))
        spans = [np.searchsorted(self.lists[:, f], (a, b + 1e-12)) for f, a, b in zip(focus, low, high, strict=True)]
        first = min(range(len(focus)), key=lambda k: spans[k][1] - spans[k][0])
        rows = self.order[spans[first][0]:spans[first][1], focus[first]]
        for k, f in enumerate(focus):
            if k != first:
                values = self.units[rows, f]
                rows = rows[(values >= low[k]) & (values <= high[k] + 1e-12)]
        return rows


def buckets(rows: pa.Table) -> dict[object, list[Bucket]]:
    """The buckets of a block by label, those of the longest rows first."""
    labels = np.array(rows["label"].to_pylist(), object)
    ids, lengths, vectors = rows["vec_id"].to_numpy(), rows["length"].to_numpy(), matrix(rows["vector"])
    found = {}
    for label in set(labels.tolist()):
        at = np.flatnonzero(labels == label)
        at = at[np.argsort(-lengths[at], kind="stable")]
        while len(at):
            cut = int((lengths[at] >= SHORTER * lengths[at[0]]).sum())
            found.setdefault(label, []).append(Bucket(ids[at[:cut]], vectors[at[:cut]], lengths[at[:cut]]))
            at = at[cut:]
    return found


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores, ties by smaller id."""
    if len(scores) > count:
        keep = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
        return keep[np.lexsort((ids[keep], -scores[keep]))[:count]]
    return np.lexsort((ids, -scores))


class Top:
    """The best rows found so far whose scores lie between ``low`` and ``high``."""

    def __init__(self, count: int, low: float = -np.inf, high: float = np.inf):
        self.count, self.low, self.high = count, low, high
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> float:
        """A score below this one cannot enter."""
        return max(self.low, self.scores[-1]) if len(self.scores) == self.count else self.low

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.least) & (scores <= self.high)
        scores, ids = np.concatenate((self.scores, scores[fits])), np.concatenate((self.ids, ids[fits]))
        at = best(scores, ids, self.count)
        self.scores, self.ids = scores[at], ids[at]


def search(bucket: Bucket, anchor: np.ndarray, length: float, own: object, tops: list[Top]) -> None:
    """Enter the rows of ``bucket`` other than ``own`` into ``tops``."""
    if bucket.lists is not None and any(len(top.ids) < top.count for top in tops):
        # A few likely rows first: they raise the score that the rest must reach.
        rows = bucket.head(anchor, FEW)
        trial = [Top(top.count, top.low, top.high) for top in tops]
        scores = bucket.scores(rows, anchor)
        for top in trial:
            top.add(scores[bucket.ids[rows] != own], bucket.ids[rows][bucket.ids[rows] != own])
        least = min(max(top.least, other.least) for top, other in zip(trial, tops, strict=True))
    else:
        least = min(top.least for top in tops)
    rows = bucket.feasible(anchor, length, least)
    scores, ids = bucket.scores(rows, anchor), bucket.ids[rows]
    other = ids != own
    for top in tops:
        top.add(scores[other], ids[other])


def in_blocks(points: DataFrame, queries: DataFrame, answer: Callable[[pa.Table, pa.Table], dict], schema: str) -> DataFrame:
    """Apply ``answer`` to every block of points together with the queries sent to it, ANCHORS_AT_ONCE or so at a time."""
    parts = max(1, -(-queries.select("vec_id").distinct().count() // ANCHORS_AT_ONCE))
    queries = queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
    points = points.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    types = arrow_schema(schema)

    def run(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = answer(rows, asked) if rows.num_rows and asked.num_rows else {name: [] for name in types.names}
        return pa.Table.from_pydict(found, schema=types)

    return points.groupBy("block", "part").cogroup(queries.groupBy("block", "part")).applyInArrow(run, schema)


def joined(found: Iterable[tuple]) -> Iterator[np.ndarray]:
    columns = list(zip(*found, strict=True))
    return (np.concatenate(column) for column in columns)


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and positive the first ``negatives`` rows of other labels that score ``low`` to ``high`` % of the positive.

    ``rows`` has vec_id (integer), embedding (array of floats) and label; ``anchors`` names the vec_ids to
    mine for.  A score is the inner product of the vectors after flooring 256 times each component; higher scores come
    first, ties by smaller vec_id.  Positives are the first ``positives`` other rows of the anchor's label.  Missing
    components of shorter vectors count as zero.  Anchors without positives, and positives without negatives in the
    range, give no rows.  Result: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    points = whole_vectors(rows)
    points = staged(points, "whole-vectors")
    blocks = max(1, -(-points.count() // BLOCK_ROWS))
    points = staged(points.repartitionByRange(blocks, "label", "length", "vec_id").withColumn("block", F.spark_partition_id()), "vector-blocks")
    anchors = staged(points.drop("block").join(anchors.select("vec_id").distinct(), "vec_id", "left_semi"), "anchors")
    kind = dict(points.dtypes)["vec_id"]

    def nearest(rows: pa.Table, asked: pa.Table) -> dict:
        known, found = buckets(rows), [(np.empty(0, np.int64),) * 3]
        for own, label, length, anchor in zip(asked["vec_id"].to_pylist(), asked["label"].to_pylist(), asked["length"].to_pylist(), matrix(asked["vector"]), strict=True):
            top = Top(positives)
            for bucket in known.get(label, []):
                search(bucket, anchor, length, own, [top])
            found.append((np.full(len(top.ids), own), top.ids, top.scores))
        return dict(zip(("anchor_id", "positive_id", "positive_score"), joined(found), strict=True))

    order = [F.col("positive_score").desc(), F.col("positive_id")]
    own_blocks = anchors.join(points.select("block", "label").distinct().toDF("block", "label"), "label")
    near = in_blocks(points, own_blocks, nearest, f"anchor_id {kind}, positive_id {kind}, positive_score long")
    near = staged(first_n_per_key(near, ["anchor_id"], order, positives).drop("rank"), "positives")

    def harder(rows: pa.Table, asked: pa.Table) -> dict:
        known, found = buckets(rows), [(np.empty(0, np.int64),) * 4]
        for own, label, length, anchor, scores in zip(asked["vec_id"].to_pylist(), asked["label"].to_pylist(), asked["length"].to_pylist(),
                                                      matrix(asked["vector"]), asked["scores"].to_pylist(), strict=True):
            # From the low to the high share of the positive's score, in whole numbers.
            tops = {score: Top(negatives, -(-low * score // 100), high * score // 100) for score in scores}
            tops = {score: top for score, top in tops.items() if top.low <= top.high}
            for other in known if tops else ():
                for bucket in known[other] if other != label else ():
                    search(bucket, anchor, length, own, list(tops.values()))
            found += [(np.full(len(top.ids), own), np.full(len(top.ids), score), top.ids, top.scores) for score, top in tops.items()]
        return dict(zip(("anchor_id", "positive_score", "negative_id", "negative_score"), joined(found), strict=True))

    wanted = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("scores"))
    # A stated set of anchors against all rows, in blocks.
    everywhere = anchors.join(wanted, "vec_id").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(points.agg(F.max("block")).first()[0] or 0))))
    hard = in_blocks(points, everywhere, harder, f"anchor_id {kind}, positive_score long, negative_id {kind}, negative_score long")
    order = [F.col("negative_score").desc(), F.col("negative_id")]
    hard = first_n_per_key(hard, ["anchor_id", "positive_score"], order, negatives)
    return near.join(hard, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


ship_by_value(__name__)
