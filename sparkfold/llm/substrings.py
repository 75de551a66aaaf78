"""Remove passages that an earlier document already has."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.fmindex import RepeatIndex
from sparkfold.llm.text import Words, over_slices, range_hash, slices, words_of
from sparkfold.session import shared_dir
from sparkfold.sources import read_table

WIDTH = 50
#: Words of an anchor; every window holds WIDTH - ANCHOR + 1 candidates for it.
ANCHOR = 8
#: Words that one index takes in; passages with the same anchor stay together.
INDEX_WORDS = 1 << 20

_POSITION = np.uint64((1 << 26) - 1)


def _passages(width: int, anchor: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(batch["text"])
            if len(words.start) < width:
                continue
            digest = range_hash(words.hashes())
            at = np.arange(len(words.start) - anchor + 1)
            grams = digest(at, at + anchor)
            # smallest candidate of each window, the first of equal ones: hash above, position below
            least, span, wanted = (grams & ~_POSITION) | at.astype(np.uint64), 1, width - anchor + 1
            while span < wanted:
                step = min(span, wanted - span)
                least, span = np.minimum(least[:-step], least[step:]), span + step
            window = np.flatnonzero(words.doc[width - 1:] == words.doc[:len(words.doc) - width + 1])
            place = (least[window] & _POSITION).astype(np.int64)
            # windows in a row with the same anchor make one passage
            begin = np.flatnonzero(np.diff(place, prepend=-1) != 0)
            if not len(begin):
                continue
            first, last = window[begin], window[np.append(begin[1:], len(window)) - 1]
            doc = words.doc[first]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(doc)), batch["row"].take(pa.array(doc)), pa.array(grams[place[begin]].view(np.int64)),
                 pa.array(digest(first, last + width).view(np.int64)), pa.array((first - words.first[doc]).astype(np.int32)),
                 pa.array((last - first + width).astype(np.int32))], ["doc_id", "row", "anchor", "content", "start", "size"])
    return run


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the passages that ``wanted`` lists for each text."""
    for batch in slices(batches):
        h = (words := words_of(batch["text"])).hashes()
        wanted = batch["wanted"].combine_chunks() if isinstance(batch["wanted"], pa.ChunkedArray) else batch["wanted"]
        part = wanted.flatten()
        doc = np.repeat(np.arange(batch.num_rows), np.asarray(wanted.value_lengths()))
        start, size = np.asarray(part.field("start")) + words.first[doc], np.asarray(part.field("size")).astype(np.int64)
        ends = np.cumsum(size)
        taken = h[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)]
        bounds = (np.append(0, ends) * 8).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [part.field("anchor"), part.field("content"), batch["doc_id"].take(pa.array(doc)),
             pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(bounds), pa.py_buffer(taken)])],
            ["anchor", "content", "doc_id", "words"])


def _search(width: int):
    def shard(rows: pa.Table) -> pa.RecordBatch:
        words = rows["words"].to_pylist()
        index = RepeatIndex(np.frombuffer(b"".join(words), np.uint64), np.array([len(x) // 8 for x in words]), np.asarray(rows["doc_id"]), width)
        passage, window, least = index.stream()
        order = np.lexsort((window, passage))
        passage, window, least = passage[order], window[order], least[order]
        new = np.flatnonzero((np.diff(passage, prepend=-1) != 0) | (np.diff(least, prepend=-1) != 0))
        last = np.append(new[1:], len(window)) - 1
        of = pa.array(passage[new])
        return pa.RecordBatch.from_arrays(
            [rows["anchor"].combine_chunks().take(of), rows["content"].combine_chunks().take(of), pa.array(window[new].astype(np.int32)),
             pa.array((window[last] + width).astype(np.int32)), pa.array(least[new])], ["anchor", "content", "low", "high", "least"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            anchors = np.asarray(batch["anchor"])
            edges = np.append(np.flatnonzero(np.diff(anchors)) + 1, len(anchors))
            words = np.diff(np.frombuffer(batch["words"].buffers()[1], np.int32)[batch["words"].offset:][:len(anchors) + 1], prepend=0)[1:] // 8
            at = 0
            for edge in edges:
                new = held and held[-1]["anchor"][-1].as_py() != anchors[at]
                if size >= INDEX_WORDS and new:
                    yield shard(pa.Table.from_batches(held))
                    held, size = [], 0
                held.append(batch.slice(at, edge - at))
                size += int(words[at:edge].sum())
                at = edge
        if held:
            yield shard(pa.Table.from_batches(held))
    return run


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the words in their spans."""
    def part(texts: pa.Array, spans: pa.Array) -> pa.Array:
        words, found = words_of(texts), spans.flatten()
        doc = np.repeat(np.arange(len(texts)), np.asarray(spans.value_lengths().fill_null(0)))
        edge = np.zeros(len(words.start) + 1, np.int64)
        np.add.at(edge, np.asarray(found.field("low")) + words.first[doc], 1)
        np.add.at(edge, np.asarray(found.field("high")) + words.first[doc], -1)
        gone = np.cumsum(edge)[:-1] > 0
        return pa.StructArray.from_arrays([pa.array(words.count), pa.array(np.bincount(words.doc[gone], minlength=len(texts))), joined(words, ~gone)],
                                          ["n_words", "n_removed", "kept_text"])
    return over_slices(part, texts, spans)


def joined(words: Words, keep: np.ndarray) -> pa.Array:
    """The words of each document for which ``keep`` is true, joined by one space."""
    left = keep.copy()
    length = words.end - words.start + 1
    byte = np.repeat(left, length)
    # no space after a document's last kept word
    at = np.flatnonzero(keep)
    last = at[np.diff(words.doc[at], append=-1) != 0]
    byte[words.end[last]] = False
    size = np.concatenate([[0], np.cumsum(byte)])
    edge = np.append(words.start, len(words.data))[words.first]
    return pa.Array.from_buffers(pa.string(), len(words.first) - 1, [None, pa.py_buffer(size[edge].astype(np.int32)), pa.py_buffer(words.data[byte])])


def remove_repeats(docs: DataFrame, width: int = WIDTH, anchor: int = ANCHOR) -> DataFrame:
    """Remove every word in a window of ``width`` words that a document with a smaller doc_id also has.

    Returns for every row of ``docs`` the row itself as ``document`` and
    ``repeats``: n_words, n_removed and ``kept_text``, the other words joined by
    one space.

    1. In each window the anchor is the ``anchor``-word run with the smallest
       hash, so equal windows have equal anchors.  Windows in a row with the
       same anchor make a passage.  Only anchors of two or more documents go on.
    2. Equal passages are reduced to that of the smallest document.
    3. Passages are dealt out by anchor.  Each task builds compressed indexes
       over them and streams them backwards through these, which gives the
       smallest document of every window.
    4. Each document drops the windows whose smallest document isn't itself.

    Windows are judged on the texts as given.  A null text has no words.  Rows
    without doc_id are kept whole and remove nothing; rows that share a doc_id
    don't remove each other's words.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    passages = texts.where("doc_id is not null").mapInArrow(
        _passages(width, anchor), "doc_id long, row long, anchor long, content long, start int, size int")
    shared = passages.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("anchor").checkpoint()
    passages = passages.join(shared, "anchor").checkpoint()

    first = passages.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "row", "start", "size")).alias("at"))
    wanted = first.groupBy(F.col("at.row").alias("row")).agg(F.collect_list(F.struct("anchor", "content", "at.start", "at.size")).alias("wanted"))
    sources = texts.join(wanted, "row").select("doc_id", "text", "wanted").mapInArrow(
        _cut_out, "anchor long, content long, doc_id long, words binary")
    least = sources.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _search(width), "anchor long, content long, low int, high int, least long")
    spans = (passages.join(least, ["anchor", "content"]).where("least < doc_id")
             .groupBy("row").agg(F.collect_set(F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))).alias("spans")))
    rows = docs.select(F.struct("*").alias("document"), F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")).alias("row"))
    without = F.arrow_udf(_without, "struct<n_words: long, n_removed: long, kept_text: string>")
    return rows.join(spans, "row", "left").select("document", without(F.col("document.text").cast("string"), F.col("spans")).alias("repeats"))


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document repeat earlier documents, and a checksum of the rest."""
    return remove_repeats(read_table(spark, base, "documents").select("doc_id", "text")).select(
        "document.doc_id", "repeats.n_words", "repeats.n_removed", F.sha2("repeats.kept_text", 256).alias("kept_sha256"))
