"""Remove passages that stand anywhere else in the corpus, word for word.

Equal windows of words must meet in one index without comparing every shard
with every document.  Each window is therefore sent where its smallest run of
RUN words (by hash) says, and neighbouring windows with the same run travel as
one piece.  Each shard indexes its pieces and streams them through the index,
which tells how far back from any word the text also occurs elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.executors import ship_by_value
from lakeshore.llm.tables import arrow_schema, corpus, map_batches, staged
from lakeshore.llm.word_index import WordIndex
from lakeshore.llm.words import mix, powers, windows, word_hashes

RUN = 8
SHARD_WORDS = 1 << 20          # an index is built once this many words have come, at the next change of run
FILTER_BITS = 1 << 28          # fixed size of the filter of runs that occur twice; when it fills up, more pieces pass
BITMAP_BITS = 32_768           # of Spark's bitmap functions
FREQUENT_RUNS = 1_000          # the most frequent runs; windows avoid them, so text around them spreads over shards
FREQUENT = 1_000               # a run that occurs less often is not among them
NOWHERE = np.uint64((1 << 64) - 1)


class Pieces:
    """The pieces of a batch of texts: for each its run, where it goes, its text, first word and bounds in ``hashes``."""

    def __init__(self, texts: Iterable[pa.Scalar], size: int, frequent: np.ndarray):
        words = [word_hashes(text.as_py() or "") for text in texts]
        lengths = np.array([len(w) for w in words], np.int64)
        self.hashes = np.concatenate(words) if words else np.empty(0, np.uint64)
        begins = np.cumsum(lengths) - lengths
        run = min(RUN, size)
        keys = windows(self.hashes, run)
        if len(self.hashes) < size:
            keys = keys[:0]
        text_of = np.repeat(np.arange(len(words)), lengths)
        whole = np.flatnonzero(text_of[:len(self.hashes) - size + 1] == text_of[size - 1:]) if len(keys) else np.empty(0, np.int64)
        place = route = whole
        if len(whole):
            views = np.lib.stride_tricks.sliding_window_view(keys, size - run + 1)
            place = route = views.argmin(1)[whole] + whole
            common = np.isin(keys, frequent)
            if common.any():
                hot = np.flatnonzero(common[place])
                rare = np.lib.stride_tricks.sliding_window_view(np.where(common, NOWHERE, keys), size - run + 1)
                other = rare[whole[hot]].argmin(1) + whole[hot]
                route = place.copy()
                route[hot] = np.where(common[other], place[hot], other)
        change = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(route, prepend=-1) != 0) | (np.diff(whole, prepend=-2) != 1))
        self.start = whole[change]
        self.end = whole[np.append(change[1:], len(whole)) - 1] + size if len(whole) else whole
        self.run, self.route = keys[place[change]], keys[route[change]]
        self.text = text_of[self.start]
        self.first = self.start - begins[self.text]

    def keep(self, chosen: np.ndarray) -> None:
        for name in ("start", "end", "run", "route", "text", "first"):
            setattr(self, name, getattr(self, name)[chosen])

    def contents(self) -> np.ndarray:
        """One hash for the words of each piece."""
        up, down = powers(len(self.hashes) + 1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.hashes * up[:len(self.hashes)])))
        return mix((sums[self.end] - sums[self.start]) * down[self.start])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def run_filter(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A bitmap of the runs that lead two pieces or more, and the most frequent runs, both of bounded size."""

    def count(batch: pa.RecordBatch) -> dict:
        runs, times = np.unique(Pieces(batch.column("text"), size, np.empty(0, np.uint64)).run, return_counts=True)
        return {"run": signed(runs), "n": times}

    runs = staged(map_batches(docs.select("text"), count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).where("n > 1"), "repeated-runs")
    slot = F.pmod("run", F.lit(FILTER_BITS)) + 1
    parts = runs.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bitmap = np.zeros((FILTER_BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in parts.toLocalIterator():
        bitmap[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    frequent = runs.where(F.col("n") >= FREQUENT).orderBy(F.col("n").desc(), "run").limit(FREQUENT_RUNS).collect()
    return bitmap.ravel(), np.array(sorted(row["run"] for row in frequent), np.int64).view(np.uint64)


def repeated_pieces(batch: pa.RecordBatch, size: int, known: Broadcast) -> Pieces:
    """The pieces whose run occurs twice or more in the corpus; a few others may pass."""
    bitmap, frequent = known.value
    pieces = Pieces(batch.column("text"), size, frequent)
    slot = signed(pieces.run) % FILTER_BITS
    pieces.keep((bitmap[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1)
    return pieces


def search_shard(pieces: dict[tuple[int, int], list], size: int) -> dict:
    """The repeated windows of a shard's pieces: route, content, and the first and last window of each stretch.

    ``pieces`` maps (route, content) to the words and the number of such pieces in the corpus.
    """
    routes = np.array([key[0] for key in pieces], np.int64)
    counts = np.array([count for _, count in pieces.values()], np.int64)
    _, inverse = np.unique(routes, return_inverse=True)
    alone = np.bincount(inverse, counts)[inverse] < 2
    chosen = [item for item, single in zip(pieces.items(), alone.tolist(), strict=True) if not single]
    if not chosen:
        return {"route": [], "content": [], "low": [], "high": []}
    keys = np.array([key for key, _ in chosen], np.int64)
    lengths = np.array([len(words) // 4 for _, (words, _) in chosen], np.int64)
    _, words = np.unique(np.frombuffer(b"".join(words for _, (words, _) in chosen), np.uint32), return_inverse=True)
    starts = np.cumsum(lengths + 1) - lengths - 1
    text = np.zeros(int(lengths.sum()) + len(lengths), np.int64)
    text[ranges(starts, lengths)] = words + 1
    index = WordIndex(text, np.repeat(counts[~alone], lengths + 1), depth=size + RUN)
    edges = np.diff(index.repeated_windows(starts, starts + lengths, size).astype(np.int8), prepend=0, append=0)
    low, high = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
    piece = np.searchsorted(starts, low, side="right") - 1
    return {"route": keys[piece, 0], "content": keys[piece, 1], "low": low - starts[piece], "high": high - starts[piece]}


def repeated_spans(docs: DataFrame, size: int) -> DataFrame:
    """Per text with repeated windows: row (the hash of its doc_id and text) and ``spans`` of first and last window."""
    known = docs.sparkSession.sparkContext.broadcast(run_filter(docs, size))
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), "text")

    def contents(batch: pa.RecordBatch) -> dict:
        pieces = repeated_pieces(batch, size, known)
        content, first, times = np.unique(pieces.contents(), return_index=True, return_counts=True)
        lengths = (pieces.end - pieces.start)[first]
        words = (pieces.hashes[ranges(pieces.start[first], lengths)] >> np.uint64(32)).astype(np.uint32)
        offsets = np.concatenate(([0], 4 * np.cumsum(lengths))).astype(np.int32)
        return {"route": signed(pieces.route[first]), "content": signed(content), "n": times,
                "words": pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(words)])}

    found = "route long, content long, low int, high int"
    types = arrow_schema(found)

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, held, last = {}, 0, None
        for batch in batches:
            for route, content, n, words in zip(*(batch.column(name).to_pylist() for name in ("route", "content", "n", "words")), strict=True):
                if held > SHARD_WORDS and route != last:
                    yield pa.RecordBatch.from_pydict(search_shard(pieces, size), schema=types)
                    pieces, held = {}, 0
                last = route
                if (route, content) in pieces:
                    pieces[route, content][1] += n
                else:
                    pieces[route, content] = [words, n]
                    held += len(words) // 4
        if pieces:
            yield pa.RecordBatch.from_pydict(search_shard(pieces, size), schema=types)

    sent = map_batches(texts.select("text"), contents, "route long, content long, n long, words binary")
    windows_found = staged(sent.repartition("route").sortWithinPartitions("route").mapInArrow(shards, found), "repeated-windows")

    def places(batch: pa.RecordBatch) -> dict:
        pieces = repeated_pieces(batch, size, known)
        return {"route": signed(pieces.route), "content": signed(pieces.contents()), "first": pieces.first,
                "row": batch.column("row").to_numpy()[pieces.text]}

    at = map_batches(texts, places, "route long, content long, first int, row long").join(windows_found, ["route", "content"])
    span = F.struct((F.col("first") + F.col("low")).alias("first"), (F.col("first") + F.col("high")).alias("last"))
    return staged(at.groupBy("row").agg(F.collect_set(span).alias("spans")), "repeated-spans")


def remove_repeats(docs: DataFrame, size: int = 35) -> DataFrame:
    """Per row of ``docs``: doc_id, the text without repeated passages, n_words and n_removed.

    A word goes if it lies in a run of ``size`` words that also starts anywhere else in ``docs``, in the same text
    or another, every copy included.  Words are separated by white space of ASCII; the ones that stay are joined by one
    space.  Null texts count as empty, shorter texts stay whole, and each of several equal rows counts as
    a text of its own.  Other columns are not returned.
    """
    spans = repeated_spans(docs, size)
    # Always a merge join: the spans grow with the texts.
    joined = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row")).join(spans.hint("merge"), "row", "left")

    def remove(batch: pa.RecordBatch) -> dict:
        texts, counts, removed = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            words = (text.as_py() or "").encode().split()
            counts.append(len(words))
            if spans.is_valid:
                edges = np.zeros(len(words) + 1, np.int64)
                first, last = (spans.values.field(k).to_numpy() for k in (0, 1))
                np.add.at(edges, first, 1)
                np.add.at(edges, last + size, -1)
                words = [word for word, covered in zip(words, np.cumsum(edges[:-1]).tolist(), strict=True) if not covered]
            removed.append(counts[-1] - len(words))
            texts.append(b" ".join(words).decode())
        return {"doc_id": batch.column("doc_id"), "text": texts, "n_words": counts, "n_removed": removed}

    kind = dict(docs.dtypes)["doc_id"]
    return map_batches(joined.select("doc_id", "text", "spans"), remove, f"doc_id {kind}, text string, n_words long, n_removed long")


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words, how many of them lie in repeated passages, and a digest of the others."""
    cleaned = remove_repeats(corpus(spark, root, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


ship_by_value(__name__)
