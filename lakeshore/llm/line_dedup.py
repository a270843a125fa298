"""Remove lines that repeat, exactly or nearly, across a corpus.

Near repeats come from an edit join; the edits allowed grow with the length of
a line.  A line of few edits is cut into one segment more than these, so a similar
line holds one of the segments unchanged, close to its place.  Segments are index
keys by line length; longer lines probe them with the few substrings that can match.

The probes grow with the third power of the edits, so longer lines have other keys.
Two similar ones share an unchanged run of a known length.  The least hash among
the substrings that start in a window of such a run is the same in both lines, and
every line lists the least hashes of all its windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.executors import ship_by_value
from lakeshore.llm.linking import COUNTS, FEW_BYTES, classes, shared_keys
from lakeshore.llm.repeated_passages import ranges
from lakeshore.llm.tables import corpus, map_batches, numbered, slot_filter, staged
from lakeshore.llm.words import BASE, code_points, line_spans, mix, powers, span_hashes
from lakeshore.operators.joins import broadcast_if_small

# Edits allowed in any line, and the characters for which a longer one may have one edit each.
MAX_EDITS = 1
CHARS_PER_EDIT = 100
# In shorter lines a single edit often changes what is said, so they repeat only exactly.
MIN_CHARS = 40
# Short texts are handled together, about as many characters at a time as a processor's cache holds.
CHUNK_CHARS = 1 << 16
# Width of the cells that say where in a line a run stands, in allowed edits.
CELL = 8
# Fixed size of the filters of keys and lines; when they fill up, more rows pass and results stay the same.
FILTER_BITS = 1 << 28
Filter = Callable[[np.ndarray], np.ndarray]
# Where keys are counted, this many bits tell their lines apart; the other bits of 64 are the key's.
MARK_BITS = 28


def letters(points: np.ndarray) -> np.ndarray:
    """Which code points are letters of any script."""
    found = (points | 32) - np.uint32(97) < 26
    others = np.flatnonzero(points > 127)
    if len(others):
        distinct, place = np.unique(points[others], return_inverse=True)
        found[others] = np.array([chr(p).isalpha() for p in distinct])[place]
    return found


@dataclass
class Lines:
    """Lines of several texts: code points, starts and ends in these, the text each is from and its number there."""

    points: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    number: np.ndarray

    def keep(self, chosen: np.ndarray) -> Lines:
        return Lines(self.points, self.starts[chosen], self.ends[chosen], self.text[chosen], self.number[chosen])

    def hashes(self) -> np.ndarray:
        return span_hashes(self.points, self.starts, self.ends).view(np.int64)


def lines_of(texts: pa.Array) -> Iterator[Lines]:
    """The lines of ``texts`` that are not empty, many short texts at a time; a null has none."""
    rows, held = [], 0
    values = texts.to_pylist()
    for k, text in enumerate(values):
        rows.append(k)
        held += len(text or "")
        if held >= CHUNK_CHARS or k == len(values) - 1:
            group = [values[row] or "" for row in rows]
            points = code_points("\n".join(group))
            starts, ends = line_spans(points)
            counts = np.array([text.count("\n") + 1 for text in group])
            number = np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts)
            yield Lines(points, starts, ends, np.repeat(rows, counts), number).keep(np.flatnonzero(ends > starts))
            rows, held = [], 0


def worded(lines: Lines, min_chars: int) -> Lines:
    """Lines of at least ``min_chars`` characters, and the shorter ones that hold a letter."""
    lengths = lines.ends - lines.starts
    kept = lengths >= min_chars
    short = np.flatnonzero(~kept)
    owners = np.repeat(short, lengths[short])
    kept[owners[letters(lines.points[ranges(lines.starts[short], lengths[short])])]] = True
    return lines.keep(np.flatnonzero(kept))


def allowed_edits(length: Column, edits: int, per_edit: int) -> Column:
    """Edits allowed between two lines of which the shorter has this length."""
    return F.greatest(F.lit(edits), F.floor(length / per_edit)).cast("int")


def segments(length: np.ndarray, edits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Start and length of each of the ``edits + 1`` segments of lines of these lengths."""
    short, longer = length // (edits + 1), length % (edits + 1)
    out, at = [], np.zeros_like(length)
    for k in range(edits + 1):
        size = short + (k > edits - longer)
        out.append((at, size))
        at = at + size
    return out


def line_keys(points: np.ndarray, starts: np.ndarray, ends: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all lines, and the line each belongs to: its own segments, and probes of those of shorter lines.

    Two lines within ``edits`` edits have a key in common.
    """
    up, down = powers(len(points) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((points + np.uint32(1)) * up[:len(points)])))
    keys, owners, lengths = [], [], ends - starts
    for less in range(edits + 1):
        target = lengths - less
        for k, (at, size) in enumerate(segments(target, edits)):
            # Before the segment at most k edits have happened, after it at most edits - k.
            for shift in range(max(-k, less - (edits - k)), min(k, less + (edits - k)) + 1):
                begin = at + shift
                fine = np.flatnonzero((begin >= 0) & (begin + size <= lengths) & (size > 0))
                first = starts[fine] + begin[fine]
                value = (sums[first + size[fine]] - sums[first]) * down[first]
                keys.append(mix(value + mix((target[fine] * (edits + 1) + k).astype(np.uint64))))
                owners.append(fine)
    return np.concatenate(keys), np.concatenate(owners)


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` neighbouring values."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = best(out[:-step], out[step:])
        done += step
    return out


def run_keys(points: np.ndarray, starts: np.ndarray, ends: np.ndarray, edits: int, per_edit: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the lines that may have more than ``edits`` edits, and the line each belongs to.

    Two such lines within their allowed edits have a key in common.
    """
    # Lines of d * per_edit characters within d edits share a run of at least d * (per_edit - 1) / (d + 1).
    run = -(-(per_edit - 1) * (edits + 1) // (edits + 2))
    size = max(1, 3 * run // 8)
    width, lengths = run - size + 1, ends - starts
    some = np.flatnonzero(lengths >= (edits + 1) * per_edit)
    if not len(some):
        return np.empty(0, np.uint64), some
    up, down = powers(len(points) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((points + np.uint32(1)) * up[:len(points)])))
    hashes = (sums[size:] - sums[:-size]) * down[:len(sums) - size]
    order = ((hashes ^ (hashes >> np.uint64(32))) * np.uint64(BASE) >> np.uint64(32)).astype(np.uint32)
    # Windows that lie within one line; the others choose nothing.
    inside = np.zeros(len(order) + 1, np.int8)
    inside[starts[some]] += 1
    inside[ends[some] - run + 1] -= 1
    least = sliding(np.minimum, order, width)
    least[np.cumsum(inside[:len(least)], dtype=np.int8) == 0] = 0
    edge = np.zeros(width - 1, np.uint32)
    chosen = np.flatnonzero((sliding(np.maximum, np.concatenate((edge, least, edge)), width) == order) & (order > 0))
    owners = some[np.searchsorted(starts[some], chosen, "right") - 1]
    places, keys, lines = chosen - starts[owners], [], []
    # A similar line has the run at most the allowed edits away: in the same cell, or across the nearest cell border,
    # where the later place also counts for the cell before.  Cells grow with the power of two below the length.  A
    # line just above a power also uses the cells below it.
    level = np.frexp(lengths[owners])[1].astype(np.int64)
    lower = np.frexp(lengths[owners] - lengths[owners] // per_edit)[1]
    for power, fine in ((level, np.arange(len(level))), (level - 1, np.flatnonzero(lower < level))):
        reach = (1 << power[fine]) // per_edit + 1
        cell, within = np.divmod(places[fine], CELL * reach)
        near = np.flatnonzero(within < reach)
        cell, fine = np.concatenate((cell, cell[near] - 1)), np.concatenate((fine, fine[near]))
        keys.append(mix(hashes[chosen[fine]] + mix((cell * 64 + power[fine]).astype(np.uint64))))
        lines.append(owners[fine])
    return np.concatenate(keys), np.concatenate(lines)


def equal_run(a: str, i: int, b: str, j: int) -> int:
    """How many characters from ``a[i]`` on equal those from ``b[j]`` on."""
    start, size, most = i, 1, min(len(a) - i, len(b) - j) + i
    while i + size <= most and a[i:i + size] == b[j:j + size]:
        i, j, size = i + size, j + size, 2 * size
    while size > 1:
        size //= 2
        if i + size <= most and a[i:i + size] == b[j:j + size]:
            i, j = i + size, j + size
    return i - start


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether ``a`` becomes ``b`` by at most ``edits`` insertions, deletions or replacements.

    For each number of edits, ``reach`` has how far into ``a`` they lead on each
    diagonal (the place in ``b`` less that in ``a``) from which the end is in reach.
    """
    shift = len(b) - len(a)
    if abs(shift) > edits:
        return False
    reach = {0: equal_run(a, 0, b, 0)}
    for done in range(1, edits + 1):
        if reach.get(shift, -1) >= len(a):
            return True
        left, new = edits - done, {}
        for k in range(max(-done, shift - left), min(done, shift + left) + 1):
            i = min(max(reach.get(k, -2) + 1, reach.get(k - 1, -2), reach.get(k + 1, -2) + 1), len(a), len(b) - k)
            if i >= max(0, -k):
                new[k] = i + equal_run(a, i, b, i + k)
        reach = new
    return reach.get(shift, -1) >= len(a)


def lines_on(batch: pa.RecordBatch, known: Filter, min_chars: int) -> Iterator[Lines]:
    """Lines of at least ``min_chars`` characters whose hash, combined with that of their document, is in a filter."""
    documents = batch.column("document").to_numpy()
    for lines in lines_of(batch.column("text")):
        lines = lines.keep(np.flatnonzero(lines.ends - lines.starts >= min_chars))
        yield lines.keep(np.flatnonzero(known(lines.hashes() ^ documents[lines.text])))


def line_filter(lines: DataFrame) -> Filter:
    """A filter of ``lines`` (item, document), of fixed size; a few other lines also pass it."""
    return slot_filter(lines.select(F.col("item").bitwiseXOR(F.col("document")).alias("line")), FILTER_BITS)


def repeated_keys(docs: DataFrame, firsts: Filter, edits: int, min_chars: int, per_edit: int) -> DataFrame:
    """Postings (see ``shared_keys``) of the keys that two different lines have, and of a few others.

    Only the first of equal lines is looked at.  Most keys belong to one line only.  They are told by a count of the
    keys alone, so their rows are never written.
    """

    def keys_of(batch: pa.RecordBatch) -> Iterator[tuple[Lines, np.ndarray, np.ndarray]]:
        for lines in lines_on(batch, firsts, min_chars):
            lengths = lines.ends - lines.starts
            # The longest lines of few edits have partners up to as many characters longer.
            few = np.flatnonzero(lengths < (edits + 1) * per_edit + edits)
            own, owner = line_keys(lines.points, lines.starts[few], lines.ends[few], edits)
            more, others = run_keys(lines.points, lines.starts, lines.ends, edits, per_edit)
            yield lines, np.concatenate((own, more)).view(np.int64), np.concatenate((few[owner], others))

    def count(batch: pa.RecordBatch) -> dict:
        # The upper bits of the key and the lower ones of the line; two lines of a key are enough.
        held = np.sort(np.concatenate([keys >> MARK_BITS << MARK_BITS | lines.hashes()[owner] & ((1 << MARK_BITS) - 1)
                                       for lines, keys, owner in keys_of(batch)]))
        change = np.diff(held >> MARK_BITS) != 0
        held = held[np.append(True, change) | np.append(change, True)] if len(held) else held
        # Keys of one part travel in one row, which takes much less time than a row for each.
        part = (held >> MARK_BITS) % parts
        held, sizes = held[np.argsort(part, kind="stable")], np.bincount(part, minlength=parts)
        some = np.flatnonzero(sizes)
        return {"part": some, "held": [own.tobytes() for own in np.split(held, np.cumsum(sizes[some])[:-1])] if len(some) else []}

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.frombuffer(own.as_buffer(), np.int64) for batch in batches for own in batch.column("held")]
        if held:
            keys = np.unique(np.concatenate(held)) >> MARK_BITS
            yield pa.RecordBatch.from_pydict({"key": np.unique(keys[1:][keys[1:] == keys[:-1]])})

    texts, parts = docs.select("document", "text"), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = map_batches(texts, count, "part int, held binary").repartition(parts, "part")
    known = slot_filter(held.mapInArrow(repeated, "key long"), FILTER_BITS)

    def choose(batch: pa.RecordBatch) -> dict:
        found = []
        for lines, keys, owner in keys_of(batch):
            some = known(keys >> MARK_BITS)
            used, owner = np.unique(owner[some], return_inverse=True)
            order = np.lexsort((keys[some], owner))
            lines, keys, owner = lines.keep(used), keys[some][order], owner[order]
            items, n = lines.hashes()[owner], (lines.ends - lines.starts)[owner]
            # The keys of a line stand in the order of their numbers, each of them once.
            begins = np.diff(owner, prepend=-1) != 0
            new = begins | (np.diff(keys, prepend=0) != 0)
            earlier = np.where(begins, items, np.roll(keys, 1))
            columns = keys, items, n, n + np.maximum(edits, n // per_edit), character_counts(lines)[owner], earlier
            found.append([column[new] for column in columns])
        return dict(zip(("key", "item", "n", "upto", "mark", "earlier"), map(np.concatenate, zip(*found, strict=True)), strict=True))

    return map_batches(texts, choose, "key long, item long, n int, upto int, mark long, earlier long")


def character_counts(lines: Lines) -> np.ndarray:
    """How many characters of each line fall in each of a few classes, up to 255, packed into one number."""
    lengths = lines.ends - lines.starts
    kinds = lines.points[ranges(lines.starts, lengths)] % COUNTS
    found = np.bincount(np.repeat(np.arange(len(lengths)) * COUNTS, lengths) + kinds, minlength=COUNTS * len(lengths))
    return np.minimum(found, 255).astype(np.uint8).view("<i8")


def line_texts(docs: DataFrame, wanted: Filter, min_chars: int) -> DataFrame:
    """Columns item and line of the lines in the filter ``wanted``."""

    def choose(batch: pa.RecordBatch) -> dict:
        items, found = [], []
        for lines in lines_on(batch, wanted, min_chars):
            items.append(lines.hashes())
            found += [lines.points[start:end].tobytes().decode("utf-32-le", "surrogatepass")
                      for start, end in zip(lines.starts, lines.ends, strict=True)]
        return {"item": np.concatenate(items), "line": found}

    return map_batches(docs.select("document", "text"), choose, "item long, line string").dropDuplicates(["item"])


def repeated_lines(docs: DataFrame, edits: int, min_chars: int, per_edit: int) -> DataFrame:
    """Per document (``document``): the numbers of its lines (``repeated``) that an equal or similar line precedes.

    ``docs`` has document (a hash that names the row), doc_id and text.  The
    order is by doc_id, nulls first, then by line number.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def list_lines(batch: pa.RecordBatch) -> dict:
        found = [worded(lines, min_chars) for lines in lines_of(batch.column("text"))]
        rows = pa.array(np.concatenate([lines.text for lines in found]))
        return {"item": np.concatenate([lines.hashes() for lines in found]),
                "document": batch.column("document").take(rows), "doc_id": batch.column("doc_id").take(rows),
                "number": np.concatenate([lines.number for lines in found]), "n": np.concatenate([lines.ends - lines.starts for lines in found])}

    lines = staged(map_batches(docs, list_lines, f"item long, document long, doc_id {kind}, number int, n int"), "lines")
    place = F.struct("doc_id", "document", "number")
    firsts = staged(lines.where(F.col("n") >= min_chars).groupBy("item").agg(F.min(place).alias("first")).select("item", "first.document"), "first-lines")
    postings = shared_keys(staged(repeated_keys(docs, line_filter(firsts), edits, min_chars, per_edit), "line-keys"))
    wanted = firsts.join(postings.select("item").distinct(), "item")
    texts = staged(line_texts(docs, line_filter(wanted), min_chars), "line-texts")

    def compare(batch: pa.RecordBatch) -> dict:
        pairs = zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True)
        similar = [within_edits(a, b, max(edits, min(len(a), len(b)) // per_edit)) for a, b in pairs]
        return {"x": batch.column("x"), "y": batch.column("y"), "similar": similar}

    def verify(pairs: DataFrame) -> DataFrame:
        pairs = staged(pairs, "line-pairs")
        items = staged(pairs.select(F.explode(F.array("x", "y")).alias("item")).distinct(), "line-items")
        some = staged(texts.join(broadcast_if_small(items, FEW_BYTES), "item", "left_semi"), "compared-lines")
        both = pairs.join(some.toDF("x", "a"), "x").join(some.toDF("y", "b"), "y")
        return map_batches(both, compare, "x long, y long, similar boolean").where("similar").select("x", "y")

    def allowed(n: Column, m: Column) -> Column:
        return allowed_edits(F.least(n, m), edits, per_edit)

    groups = classes(postings, verify, lambda n, m: F.abs(n - m) <= allowed(n, m), allowed)
    grouped = lines.join(broadcast_if_small(staged(groups, "line-groups"), FEW_BYTES), F.col("item") == F.col("node"), "left").select(
        F.coalesce("component", "item").alias("group"), "doc_id", "document", "number")
    kept = grouped.groupBy("group").agg(F.min(place).alias("first"), F.count("number").alias("times")).where("times > 1")
    later = grouped.join(kept, "group").where((F.col("document") != F.col("first.document")) | (F.col("number") != F.col("first.number")))
    return later.groupBy("document").agg(F.collect_set("number").alias("repeated"))


def dedup_lines(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS, per_edit: int = CHARS_PER_EDIT) -> DataFrame:
    """``docs`` (doc_id, text and more) without repeated lines, and ``n_removed``, how many went.

    Of all lines that are equal, or have at least ``min_chars`` characters and are
    linked by steps of at most ``edits`` edits, or one for every ``per_edit``
    characters of the shorter line if that is more, the first stays: that of the
    smallest doc_id, then of the smallest line number.  Shorter lines without a
    letter, such as closing brackets, all stay.  A text all of whose lines go
    becomes empty; a null text stays null.  A column ``n_removed`` of ``docs`` is replaced.  Rows equal in doc_id and text count
    as one document and keep the same lines.
    """
    named, names = numbered(docs)
    doc_id, text = F.col(names["doc_id"]), F.col(names["text"])
    document = F.xxhash64(doc_id, text).alias("document")
    repeated = repeated_lines(named.select(document, doc_id.alias("doc_id"), text.alias("text")), edits, min_chars, per_edit)
    found = named.withColumn("document", document).join(broadcast_if_small(staged(repeated, "repeated-lines")), "document", "left")
    clean = F.col("repeated").isNull()
    kept = F.array_join(F.filter(F.split(text, "\n", -1), lambda line, k: ~F.array_contains("repeated", k)), "\n")
    return found.withColumn(names["text"], F.when(clean, text).otherwise(kept)).select(
        *[F.col(new).alias(c) for c, new in names.items() if c != "n_removed"], F.when(clean, 0).otherwise(F.size("repeated")).alias("n_removed"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without lines that an earlier document, or the text itself, already has."""
    return dedup_lines(corpus(spark, root, "documents").select("doc_id", "text"))


ship_by_value(__name__)
