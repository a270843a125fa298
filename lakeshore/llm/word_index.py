"""A compressed full-text index over word sequences: a Burrows-Wheeler transform in a wavelet matrix.

All operations work on many patterns at once.
"""

from __future__ import annotations

import numpy as np

from lakeshore.executors import ship_by_value


class WaveletMatrix:
    """A sequence of small numbers, one bit vector for each bit, with the set bits counted per 64."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for level in reversed(range(bits)):
            ones = (symbols >> level) & 1 == 1
            packed = np.zeros(len(symbols) // 64 + 1, np.uint64)
            packed.view(np.uint8)[:(len(symbols) + 7) // 8] = np.packbits(ones, bitorder="little")
            counts = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)))
            self.levels.append((level, packed, counts, len(symbols) - int(counts[-1])))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where the symbols' block stands after all bits, plus how often each symbol occurs before its place."""
        for level, packed, counts, zeros in self.levels:
            block = places >> 6
            below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = counts[block] + np.bitwise_count(packed[block] & below)
            places = np.where((symbols >> level) & 1, zeros + ones, places - ones)
        return places


def sorted_suffixes(text: np.ndarray, bits: int, least: int) -> np.ndarray:
    """Suffixes of ``text`` ordered by their first ``least`` symbols or more."""
    depth = 62 // bits
    key = np.zeros(len(text), np.uint64)
    padded = np.concatenate((text, np.zeros(depth, text.dtype))).astype(np.uint64)
    for k in range(depth):
        key = key << np.uint64(bits) | padded[k:k + len(text)]
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(len(text), np.uint64)
        rank[order] = np.cumsum(np.concatenate(([1], ordered[1:] != ordered[:-1]))).astype(np.uint64)
        if depth >= least or rank[order[-1]] == len(text):
            return order
        following = np.concatenate((rank[depth:], np.zeros(min(depth, len(text)), np.uint64)))
        key = rank << np.uint64(32) | following
        depth *= 2


class WordIndex:
    """Finds how far back from a place the words also occur elsewhere.

    ``text`` holds pieces of whole-number words of 1 and up, each piece followed by a 0.  ``weights`` says for each
    place how many times its piece occurs.  Patterns of up to ``depth`` words can be looked up.
    """

    def __init__(self, text: np.ndarray, weights: np.ndarray, depth: int = 48):
        bits = max(1, int(text.max(initial=0)).bit_length())
        order = sorted_suffixes(text, bits, depth)
        self.text, self.size, self.depth = text, len(text), depth
        self.matrix = WaveletMatrix(text[order - 1], bits)
        self.weights = np.concatenate(([0], np.cumsum(weights[order])))
        symbols = np.arange(int(text.max(initial=0)) + 1)
        first = np.concatenate(([0], np.cumsum(np.bincount(text))))[:-1]
        self.shift = first - self.matrix.descend(symbols, np.zeros(len(symbols), np.int64))

    def repeated_back(self, ends: np.ndarray, floors: np.ndarray) -> np.ndarray:
        """For each place in ``ends`` the first place from which the words up to it occur twice or more.

        Goes no further back than ``floors`` and ``depth`` words; a word that occurs once gives the place after it.
        """
        found = ends + 1
        lanes, at = np.arange(len(ends)), ends.copy()
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), self.size)
        for _ in range(self.depth):
            words = self.text[at]
            both = self.matrix.descend(np.concatenate((words, words)), np.concatenate((low, high)))
            shift = self.shift[words]
            low, high = both[:len(at)] + shift, both[len(at):] + shift
            more = self.weights[high] - self.weights[low] > 1
            found[lanes[more]] = at[more]
            more &= at > floors[lanes]
            if not more.any():
                break
            lanes, at, low, high = lanes[more], at[more] - 1, low[more], high[more]
        return found

    def repeated_windows(self, starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
        """For each place whether the ``size`` words from it on, within a piece, occur twice or more.

        ``starts`` and ``ends`` bound the pieces.  A look back from the end of one window decides its neighbours, too:
        the words that repeat make all windows among them repeated, and a run that does not makes all around it single.
        """
        edges = np.zeros(self.size + 1, np.int64)
        first, last = starts, ends - size
        probe = last
        while len(first):
            back = self.repeated_back(probe + size - 1, first)
            hit = back <= probe
            np.add.at(edges, back[hit], 1)
            np.add.at(edges, probe[hit] + 1, -1)
            # What is left before and after the windows decided; those before a hit are tried at their first window.
            before = first, np.where(hit, back, probe) - 1, np.where(hit, first, (first + probe - 1) // 2)
            begin = np.where(hit, probe, np.minimum(back - 1, last)) + 1
            after = begin, last, (begin + last) // 2
            first, last, probe = (np.concatenate(pair) for pair in zip(before, after, strict=True))
            some = first <= last
            first, last, probe = first[some], last[some], probe[some]
        return np.cumsum(edges[:-1]) > 0


ship_by_value(__name__)
