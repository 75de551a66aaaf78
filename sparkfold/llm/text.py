"""Words of whole texts as numpy arrays, for functions that run on Arrow batches.

A word is a run of bytes other than space and the control characters tab to
carriage return.  All functions work on the UTF-8 bytes of many documents at
once, so that no Python runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once; a longer document makes a larger slice of its own.
SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
#: A-Z lowered; ASCII digits, punctuation and control characters become spaces.
_LETTERS = np.where((_LOWER >= 0x80) | ((_LOWER >= ord("a")) & (_LOWER <= ord("z"))), _LOWER, 0x20).astype(np.uint8)
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _PRIME)
_powers = np.ones(1, np.uint64)


def powers(n: int) -> np.ndarray:
    """The first n powers of an odd 64-bit base, kept between calls."""
    global _powers
    if len(_powers) < n:
        _powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(n, 1024), _PRIME, np.uint64)]))
    return _powers[:n]


_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_inverse = np.ones(1, np.uint64)


def range_hash(words: np.ndarray):
    """Function that hashes any ranges of ``words``, equal for equal words anywhere."""
    global _inverse
    if len(_inverse) <= len(words):
        _inverse = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(words) + 1024, _INVERSE)]))
    upto = np.concatenate([[np.uint64(0)], np.cumsum(words * powers(len(words)), dtype=np.uint64)])
    return lambda a, b: mix((upto[b] - upto[a]) * _inverse[a])


@dataclass
class Words:
    """Words of a run of documents.

    ``data`` holds the bytes of all words, one space after each word;
    ``start``/``end`` bound a word in it; ``doc`` is its document's index and
    ``first`` the index of each document's first word, with the total last.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    first: np.ndarray

    @property
    def count(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, *prefixes: int) -> np.ndarray | list[np.ndarray]:
        """A 64-bit hash of each word's bytes; with ``prefixes`` one array for
        each, over the word's first bytes (its closing space included)."""
        if not len(self.start):
            none = np.zeros(0, np.uint64)
            return [none for _ in prefixes] if prefixes else none
        length = self.end - self.start + 1
        within = np.arange(len(self.data)) - np.repeat(self.start, length)
        value = BYTE_VALUE[self.data] * powers(int(length.max()))[within]
        if prefixes:
            return [mix(np.add.reduceat(np.where(within < n, value, np.uint64(0)), self.start)) for n in prefixes]
        return mix(np.add.reduceat(value, self.start))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its values (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words_of(column: pa.Array, lower: bool = False, letters: bool = False) -> Words:
    """Words of each text of ``column``; ``lower`` turns A-Z into a-z first,
    ``letters`` also splits words at ASCII characters that are no letters."""
    data, offsets = text_bytes(column)
    if lower or letters:
        data = (_LETTERS if letters else _LOWER)[data]
    space = _SPACE[data]
    word_byte = ~space
    begins = word_byte.copy()
    begins[1:] &= space[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    begins[inner] = word_byte[inner]
    at = np.flatnonzero(begins)
    kept = np.flatnonzero(word_byte)
    word = np.cumsum(begins)[kept] - 1
    out = np.full(len(kept) + len(at), 0x20, np.uint8)
    out[np.arange(len(kept)) + word] = data[kept]
    length = np.bincount(word, minlength=len(at)) if len(at) else np.zeros(0, np.int64)
    end = np.cumsum(length + 1) - 1
    first = np.searchsorted(at, offsets)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(out, end - length, end, doc, first)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds about SLICE_BYTES of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        length = pc.fill_null(pc.binary_length(batch[column]), 0)
        offsets = np.append(0, np.cumsum(np.asarray(length), dtype=np.int64))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
    # the process is kept for other tasks, the memory isn't
    pa.default_memory_pool().release_unused()


def over_slices(fn, *columns: pa.Array) -> pa.Array:
    """Apply ``fn`` to slices of about SLICE_BYTES of the first column's text; put its arrays together."""
    batch = pa.RecordBatch.from_arrays(list(columns), ["text", *(f"c{i}" for i in range(1, len(columns)))])
    out = [fn(*part.columns) for part in slices([batch])]
    return pa.concat_arrays(out) if out else fn(*columns)


def per_document(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (one per word, any number of columns) for each document."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    running = np.concatenate([np.zeros((1, *values.shape[1:]), kind), np.cumsum(values, axis=0, dtype=kind)])
    return running[first[1:]] - running[first[:-1]]
