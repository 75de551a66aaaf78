"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.text import slices, words_of
from sparkfold.operators.components import connected_components
from sparkfold.session import shared_dir
from sparkfold.sources import read_table

SHINGLE = 3
MAX_BITS = 3
_HALF = np.uint64(0xFFFFFFFF)


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(batch["text"], lower=True)
            first, data = words.first, memoryview(words.data.tobytes())
            # the last words of a document start no shingle, but for the first word of a short one
            n = np.maximum(words.count - shingle + 1, np.minimum(words.count, 1))
            ends = np.concatenate([[0], np.cumsum(n)])
            head = np.arange(ends[-1]) - np.repeat(ends[:-1], n) + np.repeat(first[:-1], n)
            tail = np.minimum(head + shingle, np.repeat(first[1:], n)) - 1
            digest = xxhash.xxh64_intdigest
            hashes = np.fromiter((digest(data[a:b], 42) for a, b in zip(words.start[head].tolist(), words.end[tail].tolist())),
                                 np.uint64, len(head))
            full = np.flatnonzero(n)
            ones = np.zeros((len(n), 64), np.int64)
            if len(full):
                bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                ones[full] = np.add.reduceat(bits, ends[:-1][full], axis=0, dtype=np.int64)
            prints = np.packbits(2 * ones > n[:, None], axis=1, bitorder="little").view(np.int64).ravel()
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints)], ["doc_id", "print"])
    return run


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, print): the 64-bit SimHash of each text's word shingles.

    A-Z is lowered; shingles count as often as they occur; a text shorter than
    a shingle is one shingle, and a text without words has fingerprint zero.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _fingerprints(shingle), "doc_id long, print long")


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint under 64 keys: a half of it with one of the half's bits left out."""
    bit = np.arange(32, dtype=np.uint64)
    mask = _HALF ^ (np.uint64(1) << bit)
    for batch in batches:
        for at in range(0, batch.num_rows, 8192):
            prints = np.asarray(batch["print"].slice(at, 8192)).view(np.uint64)
            keys = [(part << np.uint64(37)) | (bit << np.uint64(32)) | ((prints >> (np.uint64(32) * part) & _HALF)[:, None] & mask)
                    for part in (np.uint64(0), np.uint64(1))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys, axis=1).ravel().view(np.int64)), pa.array(np.repeat(prints, 64).view(np.int64))],
                ["key", "print"])


def forest(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all pairs within ``max_bits`` would.

    Spreads from one fingerprint to the next and drops what it has reached, so
    a tight group costs about its size and never gives more links than members.
    """
    a, b, left = [], [], prints
    while len(left) > 1:
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            at = todo.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            if near.any():
                found = left[near]
                left = left[~near]
                a.append(np.full(len(found), at))
                b.append(found)
                todo.extend(found)
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def _links(max_bits: int):
    def within(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        edge = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
        size = np.diff(edge)
        pair = edge[:-1][size == 2]
        near = np.bitwise_count(prints[pair] ^ prints[pair + 1]) <= max_bits
        a, b = [prints[pair][near]], [prints[pair + 1][near]]
        for at, n in zip(edge[:-1][size > 2], size[size > 2]):
            for side, found in zip((a, b), forest(prints[at:at + n], max_bits)):
                side.append(found)
        links = np.unique(np.stack([np.concatenate(a), np.concatenate(b)], axis=1), axis=0).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, np.asarray(batch["key"])])
            prints = np.concatenate([prints, np.asarray(batch["print"]).view(np.uint64)])
            last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if last:  # the last key may go on in the next batch
                yield within(keys[:last], prints[:last])
                keys, prints = keys[last:], prints[last:]
        if len(keys):
            yield within(keys, prints)
    return run


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, print, component_id) of every document.

    Two documents are linked when their fingerprints differ in at most
    ``max_bits`` (3 or fewer) bits.  A fingerprint is cut into two halves; of
    three differing bits one half holds at most one, so both fingerprints agree
    in that half once the right bit is left out.  Equal fingerprints are first
    reduced to one; each is then indexed under every half with every bit left
    out, and only fingerprints that share such a key are compared.
    ``component_id`` is the smallest doc_id that links lead to.

    Texts without words share fingerprint zero and are linked like any others.
    Repeated rows stay repeated.  A document without doc_id gets its group's
    component and never names one.  Other columns are not read.
    """
    if max_bits > 3:
        raise ValueError("two segments with one free bit find pairs of up to 3 differing bits")
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    classes = prints.groupBy("print").agg(F.min("doc_id").alias("least"))
    links = (classes.select("print").mapInArrow(_variants, "key long, print long")
             .repartition("key").sortWithinPartitions("key").mapInArrow(_links(max_bits), "a long, b long"))
    parts = connected_components(links)
    classes = (classes.join(parts, classes["print"] == parts["node"], "left")
               .select("print", "least", F.coalesce("component", "print").alias("component")))
    least = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    return prints.join(classes.join(least, "component").select("print", "component_id"), "print")


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, base, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
