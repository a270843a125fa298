"""Toxicity scores from a linear classifier over character n-grams.

Every hashed n-gram of a text is a 0/1 feature, scaled by its naive Bayes
log-count ratio between toxic and other labelled texts; a logistic regression
on the scaled features gives the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.executors import ship_by_value
from lakeshore.llm.tables import corpus, map_batches, staged, summed
from lakeshore.llm.words import BASE, code_points, lower_ascii

FEATURE_BITS = 20
SIZES = (3, 4, 5, 6)
THRESHOLD = 0.3


@dataclass
class ToxicityModel:
    """One weight per feature (zero for most) and the score of a text without features, as log odds."""

    weights: np.ndarray
    bias: float


def ngram_features(text: str | None) -> np.ndarray:
    """Hashes of all character n-grams of the whole text, repeats included; A-Z count as a-z."""
    points = code_points(lower_ascii(f" {text or ''} ")).astype(np.uint64)
    found, rolling = [], np.zeros(len(points), np.uint64)
    for size in range(1, SIZES[-1] + 1):
        count = max(len(points) - size + 1, 0)
        rolling = rolling[:count] * np.uint64(BASE) + points[size - 1:size - 1 + count] + np.uint64(1)
        if size in SIZES:
            found.append((rolling ^ rolling >> np.uint64(29)) * np.uint64(BASE) >> np.uint64(64 - FEATURE_BITS))
    return np.concatenate(found).astype(np.int32)


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_features: int = 4_000,
                   penalty: float = 1.0) -> ToxicityModel:
    """Fit the classifier on at most ``max_rows`` labelled documents, those with the smallest id hashes.

    ``labels`` has doc_id and toxic (1, or 0; rows with null are left out).
    The features with the strongest evidence for one class are kept, at most
    ``max_features``.  Without texts of both classes all weights are zero.
    """
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    sample = staged(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text"), "toxicity-sample")
    size = 1 << FEATURE_BITS

    def count(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text"), strict=True):
            total[np.unique(ngram_features(text.as_py())) + size * int(toxic == 1)] += 1
            total[2 * size + int(toxic == 1)] += 1

    counts = summed(sample, count, 2 * size + 2).astype(float)
    without, toxic, (n_without, n_toxic) = counts[:size], counts[size:2 * size], counts[2 * size:]
    if not n_without or not n_toxic:
        return ToxicityModel(np.zeros(size, np.float32), -5.0 if n_without else 0.0)
    ratio = np.log((toxic + 1) / (toxic.sum() + size)) - np.log((without + 1) / (without.sum() + size))
    evidence = np.abs(toxic / n_toxic - without / n_without) * np.abs(ratio)
    kept = np.sort(np.argsort(-evidence, kind="stable")[:max_features])

    def select(batch: pa.RecordBatch) -> dict:
        own = [np.intersect1d(ngram_features(text.as_py()), kept) for text in batch.column("text")]
        return {"toxic": batch.column("toxic"), "found": [np.searchsorted(kept, x) for x in own]}

    rows = map_batches(sample, select, "toxic int, found array<int>").toArrow()
    found = rows.column("found").combine_chunks()
    row_of = np.repeat(np.arange(len(found)), found.value_lengths().to_numpy(zero_copy_only=False))
    fitted, bias = _logistic(row_of, found.flatten().to_numpy(), ratio[kept], rows.column("toxic").to_numpy() == 1, penalty)
    weights = np.zeros(size, np.float32)
    weights[kept] = fitted * ratio[kept]
    return ToxicityModel(weights, bias)


def _logistic(row_of: np.ndarray, feature: np.ndarray, scale: np.ndarray, target: np.ndarray, penalty: float,
              steps: int = 300) -> tuple[np.ndarray, float]:
    """Ridge logistic regression on sparse 0/1 features times ``scale``, by accelerated gradient steps."""
    n, k = len(target), len(scale)
    times = lambda w: np.bincount(row_of, (w * scale)[feature], n)
    back = lambda e: np.bincount(feature, e[row_of], k) * scale
    top = np.ones(k)
    for _ in range(15):
        top = back(times(top / np.linalg.norm(top)))
    step = 1 / (0.25 * (np.linalg.norm(top) + n) + penalty)
    w, bias = np.zeros(k), 0.0
    ahead, ahead_bias = w, bias
    for t in range(steps):
        error = 1 / (1 + np.exp(-times(ahead) - ahead_bias)) - target
        new, new_bias = ahead - step * (back(error) + penalty * ahead), ahead_bias - step * error.sum()
        ahead, ahead_bias = new + t / (t + 3) * (new - w), new_bias + t / (t + 3) * (new_bias - bias)
        w, bias = new, new_bias
    return w, float(bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``score`` in 0 to 1; null and empty texts get the score of no features."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))
    others = [f for f in docs.schema.fields if f.name != "score"]

    def score(batch: pa.RecordBatch) -> dict:
        (weights, bias), total = shared.value, []
        for text in batch.column("text"):
            found = ngram_features(text.as_py())
            total.append(weights[np.unique(found[weights[found] != 0])].sum(dtype=float) + bias)
        return {f.name: batch.column(f.name) for f in others} | {"score": 1 / (1 + np.exp(-np.clip(total, -500, 500)))}

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others) + ", score double"
    return map_batches(docs.select(*[F.col(f"`{f.name}`") for f in others]), score, schema)


def held_out(doc_id: Column) -> Column:
    """The quarter of the ids that training leaves out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels of three quarters of the ids."""
    docs = corpus(spark, root, "documents").select("doc_id", "text")
    model = train_toxicity(docs, corpus(spark, root, "labels").where(~held_out(F.col("doc_id"))))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


ship_by_value(__name__)
