"""Stretches of text that repeat with a fixed period, such as a phrase said again and again."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfold.llm.substrings import joined
from sparkfold.llm.text import Words, mix, over_slices, range_hash, words_of

#: A run repeats its period at least so often and has at least so many words.
EXPONENT, LENGTH = 4, 6
#: Suffixes tested for squares at once.
CHUNK = 1 << 22


@dataclass
class SuffixArray:
    """Suffixes of a text in order, with each one's rank and what it shares with the one before."""

    order: np.ndarray
    rank: np.ndarray
    common: np.ndarray


def longest(holds: Callable[[np.ndarray, np.ndarray], np.ndarray], limit: np.ndarray) -> np.ndarray:
    """For each i the largest m up to ``limit[i]`` for which ``holds`` is true of (i, m).

    ``holds`` takes arrays; it must be true of every smaller m too, and is never
    asked about 0.  The size doubles until it is too large, then halves.
    """
    low, high = np.zeros(len(limit), np.int64), limit + 1
    open_, size = np.flatnonzero(limit > 0), 1
    while len(open_):
        asked = np.minimum(size, limit[open_])
        true = holds(open_, asked)
        low[open_[true]] = asked[true]
        high[open_[~true]] = asked[~true]
        open_ = open_[true & (asked < limit[open_])]
        size *= 2
    open_ = np.flatnonzero(high - low > 1)
    while len(open_):
        asked = (low[open_] + high[open_]) // 2
        true = holds(open_, asked)
        low[open_[true]] = asked[true]
        high[open_[~true]] = asked[~true]
        open_ = open_[high[open_] - low[open_] > 1]
    return low


def suffix_array(symbols: np.ndarray) -> SuffixArray:
    """Suffix array of 64-bit symbols.

    Suffixes are sorted by their first 1, 2, 4, ... symbols; those that already
    differ from all others are left alone.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ranked = symbols[order]
    rank, at, step = np.empty(n, np.int64), np.arange(n), 1
    first = np.diff(ranked, prepend=ranked[:1]) != 0
    first[:1] = True
    while True:
        group = np.flatnonzero(first)
        size = np.diff(np.append(group, len(at)))
        rank[order[at]] = np.repeat(at[group], size)
        at = at[np.repeat(size > 1, size)]
        if not len(at):
            break
        suffix = order[at]
        ahead = suffix + step
        key = rank[suffix] * (n + 1) + np.where(ahead < n, rank[np.minimum(ahead, n - 1)] + 1, 0)
        by = np.argsort(key, kind="stable")
        order[at] = suffix[by]
        first = np.diff(key[by], prepend=-1) != 0
        step *= 2
    common = np.zeros(n, np.int64)
    same = np.flatnonzero(ranked[1:] == ranked[:-1]) + 1
    a, b, digest = order[same - 1], order[same], range_hash(symbols)
    common[same] = longest(lambda i, m: digest(a[i], a[i] + m) == digest(b[i], b[i] + m), n - np.maximum(a, b))
    return SuffixArray(order, rank, common)


def _bounds(common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Around each place between two suffixes, the suffixes that share as much as those two do."""
    depths = common.tolist()
    left, right, open_ = [0] * len(depths), [len(depths)] * len(depths), []
    for at, depth in enumerate(depths):
        while open_ and depths[open_[-1]] >= depth:
            right[open_.pop()] = at
        left[at] = open_[-1] if open_ else 0
        open_.append(at)
    return np.array(left, np.int64), np.array(right, np.int64)


def branching_squares(suffixes: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of each square, a part that stands twice in a row, that the next word doesn't carry on.

    Two suffixes that share exactly d words and begin d words apart make one.
    For each interval of suffixes that share d words, those of its smaller side
    look up by rank whether the suffix d words ahead or behind is on the other
    side.  A suffix is on the smaller side at most log n times.
    """
    left, right = _bounds(suffixes.common)
    split = np.flatnonzero(suffixes.common)
    depth, low, high = suffixes.common[split], left[split], right[split]
    behind = split - low <= high - split
    begin, size = np.where(behind, low, split), np.where(behind, split - low, high - split)
    other, until = np.where(behind, split, low), np.where(behind, high, split)
    starts, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    total = np.cumsum(size)
    at = 0
    while at < len(split):
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + CHUNK)))
        some = np.repeat(np.arange(at, to), size[at:to])
        place = np.arange(len(some)) - np.repeat(total[at:to] - size[at:to] - (total[at - 1] if at else 0), size[at:to])
        suffix, d = suffixes.order[begin[some] + place], depth[some]
        for partner in (suffix + d, suffix - d):
            inside = np.flatnonzero((partner >= 0) & (partner < len(suffixes.order)))
            rank = suffixes.rank[partner[inside]]
            hit = inside[(rank >= other[some[inside]]) & (rank < until[some[inside]])]
            starts.append(np.minimum(suffix[hit], partner[hit]))
            periods.append(d[hit])
        at = to
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(words: Words, exponent: int = EXPONENT, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, smallest period) of all runs in ``words``, by start, then period.

    A square is rotated to the left as long as the word before it equals the
    last of its first half.  Squares of one run end up with the same bounds, and
    the shortest period is the run's.
    """
    if not len(words.start):
        return (np.zeros(0, np.int64),) * 3
    # words of different documents are never equal
    symbols = mix(words.hashes() ^ mix(words.doc.astype(np.uint64) + np.uint64(1)))
    start, period = branching_squares(suffix_array(symbols))
    digest = range_hash(symbols)
    end = start + 2 * period
    start = start - longest(lambda i, m: digest(start[i] - m, start[i]) == digest(start[i] + period[i] - m, start[i] + period[i]), start)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = (np.diff(start, prepend=-1) != 0) | (np.diff(end, prepend=-1) != 0)
    keep = new & (end - start >= np.maximum(length, exponent * period))
    start, end, period = start[keep], end[keep], period[keep]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


KIND = "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


def periodic_runs(text: Column, exponent: int = EXPONENT, length: int = LENGTH) -> Column:
    """The runs of each whole text, and the text with every run cut down to its first period.

    A run is a stretch of words in which words ``period`` apart are equal, that
    can't be made longer at either end, has at least ``length`` words and holds
    its smallest period at least ``exponent`` times (2 or more).  Returns
    n_words, ``runs`` (start in words from 0, length, period) by start, then
    period, and ``collapsed``: the words outside runs and those of each run's
    first period, joined by one space.  A word goes if any run repeats it.

    A null text counts as empty: no runs, and an empty ``collapsed``.
    """
    if exponent < 2:
        raise ValueError("a run holds its period at least twice")

    def part(texts: pa.Array) -> pa.Array:
        words = words_of(texts)
        start, end, period = find_runs(words, exponent, length)
        edge = np.zeros(len(words.start) + 1, np.int64)
        np.add.at(edge, start + period, 1)
        np.add.at(edge, end, -1)
        begin = words.first[words.doc[start]] if len(start) else start
        runs = pa.StructArray.from_arrays([pa.array(start - begin), pa.array(end - start), pa.array(period)], ["start", "length", "period"])
        bounds = np.searchsorted(start, words.first).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(words.count), pa.ListArray.from_arrays(pa.array(bounds), runs), joined(words, np.cumsum(edge)[:-1] == 0)],
            ["n_words", "runs", "collapsed"])

    @F.arrow_udf(KIND)
    def find(texts: pa.Array) -> pa.Array:
        return over_slices(part, texts)

    return find(text.cast("string"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs of every document, its longest run, and checksums of all runs and of the collapsed text.

    Of equally long runs the first one counts, then that with the shorter period.
    """
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("short"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-best["back"]).alias("start"), best["length"].alias("length"),
        (-best["short"]).alias("period"), F.floor(1000 * best["length"] / -best["short"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
