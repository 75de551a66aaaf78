"""Pack tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkfold.llm.ranks import hash_piece, ranked
from sparkfold.llm.text import slices
from sparkfold.session import shared_dir
from sparkfold.sources import read_table

CAPACITY = 2048
END = 0


#: How the vocabulary's byte-level BPE splits a text before it joins bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def _byte_letters() -> dict[str, int]:
    """The characters by which a byte-level vocabulary writes bytes: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Token ids of whole texts by a byte-level BPE file of the tokenizers library.

    tiktoken runs the same vocabulary several times faster and gives the same
    ids.  It gives up on some texts, such as those with millions of spaces in a
    row; these the tokenizers library encodes itself.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        letters = _byte_letters()
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in self.tokenizer.get_vocab().items() if token not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


def _pieces(path: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = Encoder(path), np.array([END], np.uint32)
        for batch in slices(batches):
            texts = [encoder.encode(text or "") for text in batch["text"].to_pylist()]
            size = np.array([len(x) + 1 for x in texts])
            ids = np.concatenate([x for text in texts for x in (text, end)])
            n = -(-size // capacity)
            doc = np.repeat(np.arange(len(size)), n)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
            short = (size - (n - 1) * capacity)[doc]  # the first piece takes what is left over
            length = np.where(piece == 0, short, capacity)
            start = np.where(piece == 0, 0, short + (piece - 1) * capacity)
            bounds = np.append(0, np.cumsum(length)) * 4
            tokens = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), tokens],
                ["doc_id", "piece", "start", "length", "tokens"])
    return run


def tokenize(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every whole text, in pieces of at most ``capacity``.

    ``tokenizer`` is the path of a byte-level BPE file for the tokenizers
    library, present on every machine.  A document's ids end with END; a null
    text counts as empty and is END alone.  Only longer documents are cut, into
    full pieces after a first one that may be shorter.  Returns doc_id, piece,
    start and length in ids, and ``tokens``: the ids as little-endian unsigned
    32-bit numbers.  Repeated rows stay repeated; other columns are not read.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _pieces(tokenizer, capacity), "doc_id long, piece int, start long, length long, tokens binary")


def fit_patterns(counts: np.ndarray, rounds: int = 12, steps: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Patterns of two or three lengths that fill a sequence, and how often to use each.

    ``counts[n]`` is the number of pieces of length n; the last index is the
    capacity.  Repeats are the non-negative least-squares fit of the patterns'
    lengths to ``counts``; a long piece left over wastes more than a short one,
    so lengths weigh by their size.  Each round enumerates all patterns, takes in
    those that reduce the misfit most, and fits again by projected gradient steps.
    """
    full = len(counts) - 1
    weight = (np.arange(full + 1) / full) ** 2
    target = counts.astype(float)
    target[[0, full]] = 0
    i, j = np.arange(1, full)[:, None], np.arange(1, full)[None, :]
    k = full - i - j
    valid = (k >= 0) & (k <= j) & (j <= i)
    used = np.zeros((0, 3), np.int64)
    repeats = np.zeros(0)
    misfit = weight * target
    for _ in range(rounds):
        gain = np.where(valid, misfit[i] + misfit[j] + misfit[np.maximum(k, 0)], -1.0)
        best = gain.argmax(axis=1)
        rows = np.flatnonzero(gain[np.arange(full - 1), best] > 0.5)
        fresh = np.stack([rows + 1, best[rows] + 1, full - rows - best[rows] - 2], axis=1)
        both = np.concatenate([used, fresh])
        _, keep = np.unique(both @ np.array([full * full, full, 1]), return_index=True)
        repeats = np.concatenate([repeats, np.zeros(len(fresh))])[keep]
        used = both[keep]
        if not len(used):
            break
        # no gradient step may overshoot: a length's patterns times the lengths of a pattern
        step = 1 / (3 * np.bincount(used.ravel(), minlength=full + 1)[used].max(axis=1))
        ahead, before, t = repeats, repeats, 1.0
        for _ in range(steps):
            misfit = weight * (target - np.bincount(used.ravel(), np.repeat(ahead, 3), full + 1))
            repeats = np.maximum(0, ahead + step * misfit[used].sum(axis=1))
            t_next = (1 + np.sqrt(1 + 4 * t * t)) / 2
            ahead, before, t = np.maximum(0, repeats + (t - 1) / t_next * (repeats - before)), repeats, t_next
        misfit = weight * (target - np.bincount(used.ravel(), np.repeat(repeats, 3), full + 1))
    return used, repeats


def best_fit(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Pack what is left, longest first, each into the smallest gap that holds it; equal cases go together."""
    full = len(counts) - 1
    gaps: list[list[tuple[list[int], int]]] = [[] for _ in range(full + 1)]
    for length in range(full, 0, -1):
        left, gap = int(counts[length]), length
        while left:
            while gap <= full and not gaps[gap]:
                gap += 1
            if gap > full:  # as many to a new sequence as fit
                fit = full // length
                new = [([length] * fit, left // fit)] + ([([length] * (left % fit), 1)] if left % fit else [])
                for lengths, n in new:
                    if n:
                        gaps[full - length * len(lengths)].append((lengths, n))
                break
            lengths, n = gaps[gap].pop()
            fit = min(gap // length, left)
            take = min(n, left // fit)
            gaps[gap - fit * length].append((lengths + [length] * fit, take))
            if n > take:
                gaps[gap].append((lengths, n - take))
            left -= take * fit
            gap = min(gap, max(length, gap - fit * length))
    return [x for group in gaps for x in group]


def plan(counts: np.ndarray) -> pd.DataFrame:
    """Where the pieces of each length go: pieces ranked ``low`` up to ``high`` (not
    included) lie at ``offset`` of the sequences from ``sequence`` on, in order."""
    left = counts.astype(np.int64).copy()
    patterns: list[tuple[list[int], int]] = []
    used, repeats = fit_patterns(left)
    for at in np.argsort(-repeats, kind="stable"):
        lengths = [int(x) for x in used[at] if x]
        n = min(int(repeats[at] + 0.5), *(int(left[x]) // lengths.count(x) for x in lengths))
        if n > 0:
            patterns.append((lengths, n))
            for x in lengths:
                left[x] -= n
    patterns += best_fit(left)
    rank = np.zeros(len(counts), np.int64)
    rows, sequence = [], 0
    for lengths, n in patterns:
        offset = 0
        for x in lengths:
            rows.append((x, rank[x], rank[x] + n, sequence, offset))
            rank[x] += n
            offset += x
        sequence += n
    return pd.DataFrame(rows, columns=["length", "low", "high", "sequence", "offset"], dtype="int64")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with doc_id, piece and length (1 to ``capacity``).

    Only the number of pieces of each length goes to the driver, and only the
    plan, which is bounded by the capacity, comes back.  Every piece gets its
    rank among those of its length and takes the place planned for that rank.
    An empty table gives no rows.
    """
    spark = pieces.sparkSession
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    places = F.broadcast(spark.createDataFrame(plan(counts), "length long, low long, high long, sequence long, offset long"))
    rows = ranked(pieces.withColumn("_draw", F.xxhash64("doc_id", "piece")), ["length"], hash_piece(F.col("_draw")),
                  ["_draw", "doc_id", "piece"], "_rank")
    rows = rows.join(places, (rows["length"] == places["length"]) & (rows["_rank"] >= places["low"]) & (rows["_rank"] < places["high"]))
    return rows.select(*(pieces[c] for c in pieces.columns), (F.col("sequence") + F.col("_rank") - F.col("low")).alias("sequence_id"), "offset")


def packed_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pieces of all documents with their place in a sequence and a checksum in place of the ids."""
    shared_dir(docs.sparkSession)
    pieces = tokenize(docs, tokenizer).select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return pack(pieces.checkpoint())


def document_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with the tokenizer in TOKENIZER_DIR."""
    return packed_digests(read_table(spark, base, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
