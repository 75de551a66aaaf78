"""A compressed full-text index over word sequences, searched backwards."""

from __future__ import annotations

import numpy as np


class Bits:
    """A bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(-len(packed) % 8 + 8, np.uint8)]).view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]).astype(np.int32)
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class WaveletTree:
    """Counts of a symbol before a position, by one bit vector for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray):
        self.depth = max(1, int(symbols.max(initial=1)).bit_length())
        self.levels = []
        for level in reversed(range(self.depth)):
            bit = (symbols >> level) & 1 == 1
            self.levels.append(Bits(bit))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])

    def count(self, symbol: np.ndarray, *at: np.ndarray) -> list[np.ndarray]:
        """How often each ``symbol`` stands before each position of ``at``."""
        begin, ends = np.zeros(len(symbol), np.int64), list(at)
        for level, bits in zip(reversed(range(self.depth)), self.levels):
            one = (symbol >> level) & 1 == 1
            begin, *ends = (np.where(one, bits.zeros + (n := bits.ones(x)), x - n) for x in (begin, *ends))
        return [x - begin for x in ends]


def _rank(*keys: np.ndarray) -> np.ndarray:
    """Dense ranks of positions ordered by ``keys``, each below 2^31."""
    joined = keys[0].astype(np.int64) << 31 | keys[1]
    order = np.argsort(joined, kind="stable")
    new = np.diff(joined[order], prepend=-1) != 0
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


class RepeatIndex:
    """Index of passages that tells in which smallest document each window of ``width`` words occurs.

    Holds the Burrows-Wheeler transform in a wavelet tree, where each symbol's
    suffixes begin, and for suffixes that share their first ``width`` words
    where they begin and the smallest document among them.
    """

    def __init__(self, passages: np.ndarray, size: np.ndarray, owner: np.ndarray, width: int):
        """``passages`` holds the words (64-bit) of all passages, ``size`` their lengths, ``owner`` their documents."""
        self.width, self.size = width, size
        self.end = np.cumsum(size + 1) - 1  # a 0 ends each passage
        _, words = np.unique(passages, return_inverse=True)
        text = np.zeros(len(passages) + len(size), np.int64)
        inside = np.ones(len(text), bool)
        inside[self.end] = False
        text[inside] = words + 1
        self.text = text

        # order of suffixes by their first words, for 1, 2, 4, ... words and then for the width
        rank, length = text + 1, 1
        while length < width:
            step = min(length, width - length)
            rank = _rank(rank, np.append(rank[step:], np.zeros(step, np.int64)))
            length += step
        order = np.argsort(rank, kind="stable")
        self.before = WaveletTree(text[order - 1])
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.group = rank[order] - 1
        self.begin = np.append(np.flatnonzero(np.diff(self.group, prepend=-1)), len(text))
        self.least = np.minimum.reduceat(np.repeat(owner, size + 1)[order], self.begin[:-1])

    def stream(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(passage, window, smallest document) of every window, passages read backwards side by side.

        A step takes in the word before; once ``width`` words match, the word
        at the far end is let go by widening the interval to all suffixes that
        agree in the first ``width``.  Each passage is in the index, so the
        interval never empties.
        """
        order = np.argsort(-self.size, kind="stable")
        low, high = np.zeros(len(order), np.int64), np.full(len(order), len(self.text))
        found = []
        for step in range(1, int(self.size.max(initial=0)) + 1):
            live = order[:np.searchsorted(-self.size[order], -step, "right")]
            symbol = self.text[self.end[live] - step]
            low, high = (self.first[symbol] + n for n in self.before.count(symbol, low[:len(live)], high[:len(live)]))
            if step >= self.width:
                group = self.group[low]
                low, high = self.begin[group], self.begin[group + 1]
                found.append((live, self.size[live] - step, self.least[group]))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
