"""Words, lines and word shingles of a text as numpy arrays of 64-bit hashes.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  Hashes depend only on the
characters, so every task of every run computes the same ones.
"""

from __future__ import annotations

import numpy as np

from lakeshore.executors import ship_by_value

BASE = 0x9E3779B97F4A7C15


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def lower_ascii(text: str) -> str:
    """A-Z become a-z; other letters keep their case."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``count`` powers of BASE modulo 2^64, and their inverses; kept for the next text."""
    if len(_POWERS["up"]) < count:
        for name, factor in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            values = np.full(max(2 * count, 1 << 16), factor, np.uint64)
            values[0] = 1
            _POWERS[name] = np.cumprod(values)
    return _POWERS["up"], _POWERS["down"]


_POWERS = {"up": np.empty(0, np.uint64), "down": np.empty(0, np.uint64)}


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the finaliser of the splitmix generator)."""
    v = values.astype(np.uint64)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def spans(outside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs where ``outside`` is false."""
    edges = np.flatnonzero(np.diff(np.concatenate(([True], outside, [True]))))
    return edges[::2], edges[1::2]


def word_spans(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return spans((points == 32) | (points - np.uint32(9) <= 4))


def line_spans(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the lines between line feeds, empty ones included."""
    breaks = np.flatnonzero(points == 10)
    return np.concatenate(([0], breaks + 1)), np.concatenate((breaks, [len(points)]))


def span_hashes(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for the characters of each span; spans are in order, apart and not empty."""
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = powers(len(points) + 1)
    values = np.zeros(len(points) + 1, np.uint64)
    np.multiply(points + np.uint32(1), up[:len(points)], out=values[:-1])
    edges = np.column_stack((starts, ends)).ravel()
    return mix(np.add.reduceat(values, edges)[::2] * down[starts])


def word_hashes(text: str, lower: bool = False) -> np.ndarray:
    points = code_points(lower_ascii(text) if lower else text)
    return span_hashes(points, *word_spans(points))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` neighbouring hashes."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total += hashes[k:k + count] * np.uint64(pow(BASE, k + 1, 1 << 64))
    return mix(total)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles of ``text``, A-Z taken as a-z.

    A text of fewer words has its whole word sequence as its only shingle; a
    text without words, or null, has none.
    """
    words = word_hashes(text or "", lower=True)
    found = np.sort(windows(words, min(size, len(words)))) if len(words) else words
    return found[np.concatenate(([True], found[1:] != found[:-1]))] if len(found) else found


ship_by_value(__name__)
