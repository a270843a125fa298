"""Byte-level BPE encoding and decoding with a given vocabulary.

A piece of text starts as its bytes; the adjacent pair of lowest rank is merged,
the leftmost one first, until no pair can be merged.  A segment tree over the
ranks of the adjacent pairs has the next merge at its root, and a merge updates
three leaves.  The trees of many pieces are the rows of one array, so one numpy
step merges one pair in each of them.
"""

from __future__ import annotations

import hashlib
import json
import os
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from lakeshore.executors import ship_by_value
from lakeshore.llm.tables import corpus, map_batches

# How the vocabulary's tokenizer cuts text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NEVER = np.iinfo(np.int64).max
# Pieces whose ids are remembered in a task; beyond it the memory starts afresh.
REMEMBERED = 400_000
# Array cells merged at once, few enough for the processor's cache.
CELLS = 1 << 17


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else the next from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Bpe:
    """Encoder and decoder for the JSON text of a byte-level BPE tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocabulary, letters = spec["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items()}
        tokens |= {i: content.encode() for content, i in self.special.items()}
        self.token_lengths = np.array([len(tokens.get(i, b"")) for i in range(max(tokens) + 1)])
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_bytes = np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), np.uint8)
        self.byte_ids = np.zeros(256, np.int64)
        for letter, value in letters.items():
            self.byte_ids[value] = vocabulary[letter]
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"]]
        pairs = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges])
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in merges])
        self.split = regex.compile(SPLIT)
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cut = []
        for text in texts:
            pieces: list[str] = []
            for k, part in enumerate(self.cut.split(text) if self.cut else [text]):
                pieces += [part] if k % 2 else self.split.findall(part)
            cut.append(pieces)
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = list(set().union(*cut).difference(self.known))
        self.known.update(zip(new, self.merge([piece.encode("utf-8", "surrogatepass") for piece in new]), strict=True))
        self.known.update({content: i.to_bytes(4, "little") for content, i in self.special.items()})
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]

    def decode(self, ids: bytes) -> str:
        tokens = np.frombuffer(ids, "<u4")
        lengths = self.token_lengths[tokens]
        ends = np.cumsum(lengths)
        place = np.repeat(self.token_starts[tokens] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        return self.token_bytes[place].tobytes().decode("utf-8", "replace")

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece; pieces of like length are merged together, a bounded number of cells at a time."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        widths = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)
        out = [b""] * len(pieces)
        for width in np.unique(widths):
            same = np.flatnonzero(widths == width)
            for some in np.array_split(same, -(-len(same) * int(width) // CELLS)):
                ids, counts = self._merge_rows([pieces[k] for k in some], lengths[some], int(width))
                ends = (4 * np.cumsum(counts)).tolist()
                begin, data = 0, ids.astype("<u4").tobytes()
                for k, end in zip(some.tolist(), ends, strict=True):
                    out[k], begin = data[begin:end], end
        return out

    def _rank(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
        """Leaf values: rank, then place, in one number; NEVER if the two ids do not merge."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at] * width + place, NEVER)

    def _merge_rows(self, pieces: list[bytes], lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        n = len(pieces)
        inside = np.arange(width) < lengths[:, None]
        ids = np.zeros((n, width + 1), np.int64)
        ids[:, :width][inside] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (n, 1))
        before = np.tile(np.arange(-1, width + 1), (n, 1))
        tree = np.full((n, 2 * width), NEVER)
        row, place = np.nonzero(inside[:, 1:])
        tree[row, width + place] = self._rank(ids[row, place], ids[row, place + 1], place, width)
        renew(tree)
        flat = tree.ravel()
        alive = inside.copy()
        rows = np.flatnonzero(tree[:, 1] != NEVER)
        while len(rows):
            rank, left = np.divmod(tree[rows, 1], width)
            right = after[rows, left]
            following, previous = after[rows, right], before[rows, left]
            ids[rows, left] = merged = self.merged[rank]
            alive[rows, right] = False
            after[rows, left] = following
            before[rows, following] = left
            tree[rows, width + right] = NEVER
            pair = self._rank(merged, ids[rows, following], left, width)
            tree[rows, width + left] = np.where(following < lengths[rows], pair, NEVER)
            some = np.flatnonzero(previous >= 0)
            place = previous[some]
            tree[rows[some], width + place] = self._rank(ids[rows[some], place], merged[some], place, width)
            # The three changed leaves are renewed up to the root, level by level; all trees lie in one flat array.
            nodes = np.stack((right, left, np.maximum(previous, 0))) + width
            base = rows * (2 * width)
            for _ in range(width.bit_length() - 1):
                nodes >>= 1
                child = base + 2 * nodes
                flat[base + nodes] = np.minimum(flat[child], flat[child + 1])
            rows = rows[tree[rows, 1] != NEVER]
        return ids[:, :width][alive], alive.sum(1)


def renew(tree: np.ndarray) -> None:
    """Set every inner node of each row's tree to the least of its children, from the leaves up."""
    level = tree.shape[1] // 2
    while level > 1:
        np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2], out=tree[:, level // 2:level])
        level //= 2


def read_definition(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder`` (by default the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def round_trip(docs: DataFrame, definition: str) -> DataFrame:
    """Per row of ``docs``: doc_id, its token ids and the text decoded from them.  A null text counts as empty."""
    return _with_bpe(docs, definition, "ids array<int>, decoded string", lambda bpe, ids: {
        "ids": [np.frombuffer(x, "<i4") for x in ids], "decoded": [bpe.decode(x) for x in ids]})


def round_trip_digests(docs: DataFrame, definition: str) -> DataFrame:
    """As ``round_trip``, with the number of ids and SHA-256 digests instead of the ids and the decoded text."""
    return _with_bpe(docs, definition, "n_tokens long, ids_sha256 string, decoded_sha256 string", lambda bpe, ids: {
        "n_tokens": [len(x) // 4 for x in ids], "ids_sha256": [hashlib.sha256(x).hexdigest() for x in ids],
        "decoded_sha256": [hashlib.sha256(bpe.decode(x).encode()).hexdigest() for x in ids]})


def _with_bpe(docs: DataFrame, definition: str, schema: str, columns) -> DataFrame:
    shared, held = docs.sparkSession.sparkContext.broadcast(definition), []

    def run(batch: pa.RecordBatch) -> dict:
        if not held:
            held.append(Bpe(shared.value))
        ids = held[0].encode([text or "" for text in batch.column("text").to_pylist()])
        return {"doc_id": batch.column("doc_id")} | columns(held[0], ids)

    return map_batches(docs.select("doc_id", "text"), run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {schema}")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return round_trip_digests(corpus(spark, root, "documents"), read_definition("byte_bpe_50k.json"))


ship_by_value(__name__)
