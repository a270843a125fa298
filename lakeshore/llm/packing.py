"""Pack tokenized documents into training sequences of fixed length.

Best-fit decreasing over the whole corpus: the longest pieces are placed first,
each into the open sequence it fills most tightly.  Pieces of one length are
interchangeable and lengths are bounded, so the packing is decided on the count
of pieces per length; the resulting plan, whose size does not depend on the
corpus, is then applied to all pieces in parallel.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeshore.executors import ship_by_value
from lakeshore.llm.bpe import byte_letters, read_definition
from lakeshore.llm.tables import corpus, map_batches, slices, staged

SEQUENCE = 2048
SEPARATOR = 0
# Words whose ids are remembered in a task; beyond it the memory starts afresh.
REMEMBERED = 600_000
# Words that are tokenized in one text, and the character that ends each of them there.  Longer texts cost more for a word.
WORDS_AT_ONCE = 1_000
WORD_END = "\0"
# Plain letters and the marks after them are tokenized apart, so a word is the same one before a comma and a full stop.
MARKED = re.compile(r"([a-z\u00df-\u00f6\u00f8-\u00ff]+)([!-/:-@\[-`{-~]*)")
# Such letters need no normalizing and no cutting, which take longer than merging.
PLAIN = re.compile(r"(?:[a-z\u00df-\u00f6\u00f8-\u00ff]+ |\0 )+")
# Texts are cut into words in groups of about this many bytes, because the words take many times as much memory.
GROUP_BYTES = 1 << 19


class WordTokenizer:
    """A byte-level tokenizer that drops white space and upper case, given each distinct word once.

    Its ids of a text are those of the blank-separated words in turn.  New words
    are tokenized many at a time, with a character between them whose only id
    tells where each one ends.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.merge = self.tokenizer.model.tokenize
        self.letters = {value: letter for letter, value in byte_letters().items() if value != ord(" ")}
        [self.end] = self._ids(WORD_END).tolist()
        self.words: dict[str, bytes] = {"": b""}

    def _ids(self, text: str) -> np.ndarray:
        if PLAIN.fullmatch(text):
            words = text.encode().decode("latin-1").translate(self.letters).split()
            return np.array([token.id for word in words for token in self.merge(word)], "<u4")
        [found] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, "<u4")

    def _word_ids(self, words: list[str]) -> Iterator[bytes]:
        ids, start = self._ids("".join(f"{word} {WORD_END} " for word in words)), 0
        data = ids.tobytes()
        for end in (4 * np.flatnonzero(ids == self.end)).tolist():
            yield data[start:end]
            start = end + 4

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        # Lowering bytes touches A-Z only; texts that may name a special token stay as they are.
        lowered = [text if "<|" in text else text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass") for text in texts]
        cut = [text.replace("\n", " ").split(" ") for text in lowered]
        if len(self.words) > REMEMBERED:
            self.words = {"": b""}
        new = set().union(*cut).difference(self.words)
        marked = {word: match.groups() for word in new if (match := MARKED.fullmatch(word))}
        plain = {letters for letters, _ in marked.values()}.difference(self.words)
        others = new.difference(marked).union({marks for _, marks in marked.values()}).difference(self.words)
        # Words that hold the separating character themselves are tokenized alone.
        alone = {word for word in others if WORD_END in word}
        self.words.update((word, self._ids(word).tobytes()) for word in alone)
        for together in (list(plain), list(others - alone)):
            for k in range(0, len(together), WORDS_AT_ONCE):
                some = together[k:k + WORDS_AT_ONCE]
                self.words.update(zip(some, self._word_ids(some), strict=True))
        self.words.update((word, self.words[letters] + self.words[marks]) for word, (letters, marks) in marked.items() if marks)
        return [b"".join(map(self.words.__getitem__, words)) for words in cut]


def token_pieces(docs: DataFrame, definition: str, with_ids: bool = False) -> DataFrame:
    """Per document: its token ids and a closing 0, cut into pieces of at most 2048.

    Columns doc_id, piece, start, length and ids_crc32, and ``ids`` if asked for.
    A null text counts as empty: its only piece is the closing 0.
    """
    shared, held = docs.sparkSession.sparkContext.broadcast(definition), []

    def cut(batch: pa.RecordBatch) -> dict:
        if not held:
            held.append(WordTokenizer(shared.value))
        rows, source = [], []
        groups = (held[0].encode([text or "" for text in group.column("text").to_pylist()]) for group in slices(batch, GROUP_BYTES))
        for k, ids in enumerate(chain.from_iterable(groups)):
            ids += SEPARATOR.to_bytes(4, "little")
            for piece, start in enumerate(range(0, len(ids), 4 * SEQUENCE)):
                own = ids[start:start + 4 * SEQUENCE]
                rows.append((piece, start // 4, len(own) // 4, zlib.crc32(own), np.frombuffer(own, "<i4") if with_ids else None))
                source.append(k)
        columns = dict(zip(("piece", "start", "length", "ids_crc32", "ids"), zip(*rows, strict=True), strict=True))
        if not with_ids:
            del columns["ids"]
        return {"doc_id": batch.column("doc_id").take(pa.array(source))} | columns

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
                       + ", ids array<int>" * with_ids)


class OpenSequences:
    """Open sequences by free space; a segment tree finds the tightest one with room in logarithmic time."""

    def __init__(self, largest: int):
        self.leaves = 1 << largest.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.runs: dict[int, list[tuple[int, int, int]]] = {}

    def add(self, free: int, first: int, count: int) -> None:
        """``count`` sequences numbered from ``first`` that have ``free`` places left."""
        if free and count:
            self.runs.setdefault(free, []).append((first, count, free))
            self._count(free, 1)

    def take(self, least: int) -> tuple[int, int, int] | None:
        """Remove a run (first, count, free) of the smallest free space that is at least ``least``."""
        node = self.leaves + least
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.filled[2 * node])
        free = node - self.leaves
        self._count(free, -1)
        return self.runs[free].pop()

    def _count(self, free: int, change: int) -> None:
        node = self.leaves + free
        while node:
            self.filled[node] += change
            node >>= 1


def best_fit(counts: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing for ``counts`` pieces of each length, equal pieces handled together.

    Returns steps (length, from, to, sequence, each, offset): of the pieces of
    ``length``, numbers ``from`` up to ``to`` fill sequences from ``sequence`` on,
    ``each`` to a sequence, beginning at ``offset`` in it.
    """
    steps, sequences, opened = [], OpenSequences(size), 0
    for length in sorted(counts, reverse=True):
        done, total = 0, counts[length]
        while done < total:
            run = sequences.take(length)
            if run is None:
                run = (opened, -(-(total - done) // (size // length)), size)
                opened += run[1]
            first, count, free = run
            each = free // length
            placed = min(total - done, count * each)
            steps.append((length, done, done + placed, first, each, size - free))
            full, rest = divmod(placed, each)
            sequences.add(free - each * length, first, full)
            sequences.add(free - rest * length, first + full, min(1, rest))
            used = full + min(1, rest)
            sequences.add(free, first + used, count - used)
            done += placed
    return steps


def pack(pieces: DataFrame) -> DataFrame:
    """``pieces`` (doc_id, piece, length and more) with their ``sequence_id`` and ``offset``.

    Pieces of one length are numbered in parallel over hash groups, so a length
    that many pieces share is not one task's work.
    """
    groups = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = staged(pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))), "pieces")
    counts = staged(pieces.groupBy("length", "part").count(), "piece-counts")
    totals = {row["length"]: row["total"] for row in counts.groupBy("length").agg(F.sum("count").alias("total")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = pieces.withColumn("number", F.row_number().over(order) - 1).join(first, ["length", "part"]).withColumn(
        "number", F.col("number") + F.col("first"))
    # At most a few steps for each possible length, whatever the corpus holds.
    plan = F.broadcast(pieces.sparkSession.createDataFrame(
        best_fit(totals), "step_length long, low long, high long, sequence long, each long, base long"))
    inside = (F.col("length") == F.col("step_length")) & (F.col("number") >= F.col("low")) & (F.col("number") < F.col("high"))
    nth = F.col("number") - F.col("low")
    return numbered.join(plan, inside).select(
        *[c for c in pieces.columns if c != "part"], (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("base") + nth % F.col("each") * F.col("length")).alias("offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """The packed training sequences (sequence_id, doc_ids, ids) of pieces that carry their ``ids``."""
    inside = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(inside.alias("p")).select(
        "sequence_id", F.col("p.doc_id").alias("doc_ids"), F.flatten("p.ids").alias("ids"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return pack(token_pieces(corpus(spark, root, "documents"), read_definition("word_bpe_49k.json")))


ship_by_value(__name__)
