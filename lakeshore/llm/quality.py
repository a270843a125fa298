"""Quality rules: counts per text and a log-likelihood ratio against a trusted corpus.

The ratio compares two multinomials over hashed word unigrams and bigrams:
one of trusted documents, one of the whole raw corpus.  It is divided by the
number of n-grams, so long and short texts share one threshold, and every
document is decided by that threshold alone, without sampling.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.executors import ship_by_value
from lakeshore.llm.tables import corpus, hashed_slots, map_batches, on_slots, summed
from lakeshore.llm.words import code_points, span_hashes, windows, word_spans

BUCKET_BITS = 18
FILTER_BITS = 1 << 26  # size of the filter over trusted ids
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
BLANKS = " \t\n\v\f\r"


def ngram_buckets(hashes: np.ndarray) -> np.ndarray:
    """Buckets of the unigrams and bigrams of a sequence of word hashes."""
    return (np.concatenate((hashes, windows(hashes, 2))) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log of trusted over raw probability for every n-gram bucket.

    Raw counts cover all of ``docs``; trusted ones all whose doc_id is in
    ``trusted``.  Without trusted documents all ratios are zero.

    A filter of fixed size over the trusted ids goes to every task, so only the texts of documents
    that pass it are shuffled to be joined with the ids themselves.
    """
    ids = trusted.select("doc_id").where("doc_id is not null").distinct()
    size = 1 << BUCKET_BITS
    known = docs.sparkSession.sparkContext.broadcast(hashed_slots(ids.select(F.xxhash64("doc_id")), FILTER_BITS))

    def count(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for text in batch.column("text"):
            points = code_points(text.as_py() or "")
            own = np.bincount(ngram_buckets(span_hashes(points, *word_spans(points))), minlength=1)
            total[:len(own)] += own

    def likely(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passing = on_slots(known.value, batch.column("mark").to_numpy(), FILTER_BITS)
            yield batch.select(["doc_id", "text"]).filter(pa.array(passing))

    texts = docs.select("doc_id", "text")
    passing = texts.select("doc_id", "text", F.xxhash64("doc_id").alias("mark")).mapInArrow(likely, texts.schema)
    raw = summed(texts.select("text"), count, size).astype(float)
    good = summed(passing.join(ids.hint("merge"), "doc_id", "left_semi").select("text"), count, size).astype(float)
    if not good.any():
        return np.zeros(size)
    # The raw multinomial also smooths the trusted one, so an n-gram the trusted texts lack weighs as a few unseen words.
    prior = (raw + 1) / (raw.sum() + size)
    return np.log((good + 0.1 * good.sum() * prior) / (1.1 * good.sum())) - np.log(prior)


def text_counts(text: str, points: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> dict[str, int]:
    """The counts behind the fixed rules: characters in words, symbols, repeated lines and words in repeated windows."""
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if line.strip(BLANKS):
            repeated += line in seen
            seen.add(line)
    runs, inverse, times = np.unique(windows(hashes, REPEAT_WINDOW), return_inverse=True, return_counts=True)
    found = np.flatnonzero(times[inverse] > 1) if len(runs) else runs.astype(np.int64)
    cover = np.bincount(found, minlength=len(hashes) + 1) - np.bincount(found + REPEAT_WINDOW, minlength=len(hashes) + 1)
    return {"n_words": len(hashes), "word_chars": int((ends - starts).sum()), "n_symbols": sum(map(text.count, SYMBOLS)),
            "n_dup_lines": repeated, "n_repeat_words": int((np.cumsum(cover[:len(hashes)]) > 0).sum())}


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_quality(docs: DataFrame, ratios: np.ndarray, threshold: float = -0.15) -> DataFrame:
    """Per row of ``docs``: doc_id, the text counts, base_failed, score and kept.

    A text fails the fixed rules with fewer than 20 words or with over 30 % of
    its words in repeated eight-word windows.  It is kept if it passes them and
    its length-normalised log-likelihood ratio reaches ``threshold``.  Null
    texts count as empty and fail.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def judge(batch: pa.RecordBatch) -> dict:
        rows = []
        for value in batch.column("text"):
            text = value.as_py() or ""
            points = code_points(text)
            starts, ends = word_spans(points)
            hashes = span_hashes(points, starts, ends)
            row = text_counts(text, points, starts, ends, hashes)
            row["base_failed"] = row["n_words"] < MIN_WORDS or 100 * row["n_repeat_words"] > MAX_REPEAT_PERCENT * row["n_words"]
            row["score"] = float(shared.value[ngram_buckets(hashes)].mean()) if len(hashes) else 0.0
            row["kept"] = not row["base_failed"] and row["score"] >= threshold
            rows.append(row)
        return {"doc_id": batch.column("doc_id")} | {name: [row[name] for row in rows] for name in (*COUNTS, "base_failed", "score", "kept")}

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, score double, kept boolean"
    return map_batches(docs.select("doc_id", "text"), judge, schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict for every document; documents labelled as good are the trusted corpus."""
    docs = corpus(spark, root, "documents")
    return judge_quality(docs, log_ratios(docs, corpus(spark, root, "labels").where("quality = 1")))


ship_by_value(__name__)
