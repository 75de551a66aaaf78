"""Find documents that contain passages of a benchmark, also reworded ones."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.text import Words, mix, over_slices, slices, words_of
from sparkfold.sources import read_table

FEATURES = 1 << 17
#: Dimensions of the latent space.
RANK = 256
#: Documents are compared in windows of three cells, one cell apart.
CELL = 16
#: A passage is looked for in pieces of a window's size.
PIECE = 3 * CELL
#: Share of the cosine that a piece's exact copy reaches, at which a window gets a closer look.
COSINE = 0.3
#: Share of a passage's words that a document must have in order: alone, or with the passage's last sentence.
COPY, REWORDED, ANSWER = 0.8, 0.5, 0.8


def _features(words: Words) -> np.ndarray:
    return (words.hashes() >> np.uint64(47)).astype(np.int64)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of the partition's documents each feature stands; feature -1 counts documents."""
    total, docs = np.zeros(FEATURES, np.int64), 0
    for batch in slices(batches):
        words = words_of(batch["text"], letters=True)
        total += np.bincount(np.unique(words.doc * FEATURES + _features(words)) % FEATURES, minlength=FEATURES)
        docs += batch.num_rows
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(-1, at)), pa.array(np.append(docs, total[at]))], ["feature", "n"])


def inverse_frequencies(passages: DataFrame) -> np.ndarray:
    """Weight of each feature, from the number of different passages that have it; never zero.

    A word that no passage has weighs as much as one that a single passage has.
    Documents aren't counted: a passage copied into many of them would make its
    own words look common, and so be missed.
    """
    counts = passages.select("text").distinct().mapInArrow(_document_counts, "feature long, n long")
    counts = counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow().to_pandas().set_index("feature")["n"]
    n = counts.pop(-1) if -1 in counts else 0
    seen = np.zeros(FEATURES)
    seen[counts.index] = counts
    return (0.2 + np.log((n + 1) / np.maximum(seen, 1))).astype(np.float32)


@dataclass
class LatentIndex:
    """Passages in the latent space, with what tasks need to place windows there."""

    weight: np.ndarray  # of each feature
    row: np.ndarray  # of each feature in ``basis``; 0, which is all zeros, if no passage has it
    basis: np.ndarray
    items: list[int | None]
    words: list[list[int]]
    answer: list[int]  # words in the passage's last sentence
    places: np.ndarray  # of each piece, of length 1
    reach: np.ndarray  # cosine of each piece's exact copy with the piece's place
    passage: np.ndarray  # that a piece belongs to
    begin: np.ndarray  # of a piece in its passage, in words


def _products(weight, rank: int, basis=None):
    """Rows of A'(AX) for the TF-IDF rows A of passages; X is a random matrix, or ``basis``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(batch["text"], letters=True)
            feature = _features(words)
            if not len(feature):
                continue
            if basis is None:  # each feature's row of the random matrix, from its number
                draw = mix(feature[:, None].astype(np.uint64) * np.uint64(rank) + np.arange(1, rank + 1, dtype=np.uint64))
                x = (draw >> np.uint64(11)).astype(np.float64) / 2**52 - 1
            else:
                rows, matrix = basis.value
                x = matrix[rows[feature]]
            w = weight.value[feature][:, None]
            starts = np.flatnonzero(np.diff(words.doc, prepend=-1))
            y = np.add.reduceat(w * x, starts, axis=0)
            z = w * np.repeat(y, np.diff(np.append(starts, len(feature))), axis=0)
            order = np.argsort(feature, kind="stable")
            first = np.flatnonzero(np.diff(feature[order], prepend=-1))
            z = np.add.reduceat(z[order], first, axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(feature[order][first]), pa.array(list(z), pa.list_(pa.float64()))], ["feature", "z"])
    return run


def latent_basis(passages: DataFrame, weight: np.ndarray, rank: int = RANK, turns: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Leading right singular vectors of the passages' TF-IDF matrix, by randomised subspace iteration.

    The products with the matrix are made and summed where the passages are;
    only one row for each feature of the passages, at most FEATURES, goes to the
    driver to be made orthogonal.  Returns each feature's row and the vectors.
    """
    sc = passages.sparkSession.sparkContext
    held, basis = sc.broadcast(weight), None
    row, q = np.zeros(FEATURES, np.int64), np.zeros((1, 1), np.float32)
    for _ in range(turns):
        parts = passages.select("text").mapInArrow(_products(held, rank, basis), "feature long, z array<double>")
        sums = parts.select("feature", F.posexplode("z").alias("i", "z")).groupBy("feature", "i").agg(F.sum("z").alias("z"))
        rows = sums.groupBy("feature").agg(F.sort_array(F.collect_list(F.struct("i", "z")))["z"].alias("z")).toArrow()
        if not rows.num_rows:
            break
        z = np.asarray(rows["z"].combine_chunks().flatten()).reshape(rows.num_rows, -1)
        q = np.concatenate([np.zeros((1, min(z.shape))), np.linalg.qr(z)[0]])
        row = np.zeros(FEATURES, np.int64)
        row[np.asarray(rows["feature"])] = np.arange(1, len(q))
        basis = sc.broadcast((row, q))
    return row, q.astype(np.float32)


def build_index(passages: DataFrame, rank: int = RANK) -> LatentIndex:
    """Index ``passages`` (item_id, text).

    A benchmark is held whole by every task: it is the set of queries, and
    doesn't grow with the documents.  Passages without words are left out.
    """
    passages = passages.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    weight = inverse_frequencies(passages)
    row, basis = latent_basis(passages, weight, rank)
    table = passages.distinct().toArrow().combine_chunks()
    text = table["text"].combine_chunks() if table.num_rows else pa.array([], pa.string())
    words = words_of(text, letters=True)
    last = words_of(pa.array([_last_sentence(t) for t in text.to_pylist()], pa.string()), letters=True).count
    feature, h, count = _features(words), words.hashes(), words.count
    keep = np.flatnonzero(count)
    # each passage in equal pieces of at most PIECE words
    pieces = -(-count[keep] // PIECE)
    passage = np.repeat(np.arange(len(keep)), pieces)
    nth = np.arange(len(passage)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = nth * count[keep][passage] // pieces[passage]
    places, size = np.zeros((len(passage), basis.shape[1]), np.float32), np.zeros(len(passage))
    if len(passage):
        at = words.first[keep][passage] + begin
        places = np.add.reduceat(weight[feature][:, None] * basis[row[feature]], at, axis=0)
        size = np.sqrt(np.add.reduceat(weight[feature].astype(np.float64) ** 2, at))
    length = np.maximum(np.linalg.norm(places, axis=1), 1e-9)
    ids = table["item_id"].to_pylist()
    return LatentIndex(weight, row, basis, [ids[i] for i in keep], [h[words.first[i]:words.first[i + 1]].tolist() for i in keep], [int(last[i]) for i in keep],
                       places / length[:, None], np.minimum(length / np.maximum(size, 1e-9), 1), passage, begin)


def _last_sentence(text: str) -> str:
    """The text after the last sentence end or line break but one: where a benchmark has its answer."""
    body = text.rstrip(" \t\r\n.!?")
    at = max(body.rfind(mark) for mark in (". ", "? ", "! ", "\n"))
    return body[at + 1:]


def common_order(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, one bit for each element of ``a``."""
    where: dict[int, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    row, all_ = (1 << len(a)) - 1, (1 << len(a)) - 1
    for x in b:
        hit = row & where.get(x, 0)
        row = ((row + hit) | (row - hit)) & all_
    return len(a) - row.bit_count()


def _candidates(index: LatentIndex, words: Words, cosine: float) -> Iterator[tuple[int, int, int, float]]:
    """(document, cell, piece, cosine) of every window near enough to a piece of a passage."""
    feature = _features(words)
    position = np.arange(len(feature)) - words.first[words.doc]
    per_doc = -(-words.count // CELL)
    begin = np.concatenate([[0], np.cumsum(per_doc)])
    cell = begin[words.doc] + position // CELL
    weight = index.weight[feature]
    size = np.bincount(cell, weight * weight, begin[-1])
    hit = np.flatnonzero(index.row[feature])
    place = np.zeros((begin[-1] + 2, index.basis.shape[1]), np.float32)
    if not len(hit) or not len(index.items):
        return
    starts = np.flatnonzero(np.diff(cell[hit], prepend=-1))
    turn = np.arange(len(hit)) - np.repeat(starts, np.diff(np.append(starts, len(hit))))
    for i in range(CELL):  # a cell's first word, its second, and so on: each cell once in a turn
        some = hit[turn == i]
        place[cell[some]] += weight[some][:, None] * index.basis[index.row[feature[some]]]
    doc = np.repeat(np.arange(len(per_doc)), per_doc)
    total, length = place[:-2].copy(), size.copy()
    for ahead in (1, 2):
        same = np.flatnonzero(doc[ahead:] == doc[:len(doc) - ahead])
        total[same] += place[same + ahead]
        length[same] += size[same + ahead]
    length = np.sqrt(np.maximum(length, 1e-9))
    least = cosine * index.reach
    near = np.flatnonzero(np.linalg.norm(total, axis=1) >= least.min() * length)
    for at in range(0, len(near), 4096):
        some = near[at:at + 4096]
        likeness = total[some] @ index.places.T / length[some][:, None]
        window, piece = np.nonzero(likeness >= least)
        place = some[window]
        yield from zip(doc[place].tolist(), (place - begin[doc[place]]).tolist(), piece.tolist(), likeness[window, piece].tolist())


FOUND = "array<struct<item_id: long, cosine: double, copied: double, answered: double, start: long, end: long>>"


def _compare(index: LatentIndex, words: Words, cosine: float) -> dict[tuple[int, int], tuple]:
    """Best match of each document and passage that are near enough and agree in order."""
    h, count, first = words.hashes().tolist(), words.count.tolist(), words.first.tolist()
    best: dict[tuple[int, int], tuple] = {}
    seen: set[tuple[int, int, int]] = set()
    passages, starts = index.passage.tolist(), index.begin.tolist()
    for doc, cell, piece, likeness in _candidates(index, words, cosine):
        item = passages[piece]
        passage = index.words[item]
        at = cell * CELL - starts[piece]  # where the passage would begin
        place = (doc, item, at // max(CELL, len(passage) // 8))
        if place in seen:  # another piece has led here
            continue
        seen.add(place)
        low, high = max(0, at - len(passage) // 2), min(count[doc], at + PIECE + len(passage) + len(passage) // 2)
        part = h[first[doc] + low:first[doc] + high]
        # no more words can be common in order than in any order
        if sum(map(set(part).__contains__, passage)) < REWORDED * len(passage):
            continue
        copied = common_order(passage, part) / len(passage)
        if copied < REWORDED:
            continue
        answer = passage[len(passage) - index.answer[item]:]
        answered = common_order(answer, part) / max(len(answer), 1)
        if copied >= COPY or answered >= ANSWER:
            best[doc, item] = max(best.get((doc, item), (0.0,)), (copied, answered, likeness, low, high))
    return best


def passages_in(text: Column, index: LatentIndex, cosine: float = COSINE) -> Column:
    """The indexed passages that each whole text contains, as an array of FOUND.

    Windows over the text are placed in the latent space.  An exact copy of a
    passage's piece reaches a certain cosine there, the lower the more passages
    share the space.  Where a window has the share ``cosine`` of that, the words
    around it are compared with the passage in order: ``copied`` is the longest common
    subsequence's share of the passage, ``answered`` that of its last sentence.
    A passage counts if ``copied`` is COPY, or REWORDED with ``answered``
    ANSWER.  ``start`` and ``end`` bound the best window's surroundings in words.

    Case and ASCII punctuation make no difference.  Null and empty texts
    contain nothing.
    """
    held = SparkSession.active().sparkContext.broadcast(index)
    kind = pa.list_(pa.struct([("item_id", pa.int64()), *((n, pa.float64()) for n in ("cosine", "copied", "answered")), ("start", pa.int64()), ("end", pa.int64())]))

    def search(texts: pa.Array) -> pa.Array:
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for (doc, item), (copied, answered, likeness, low, high) in _compare(held.value, words_of(texts, letters=True), cosine).items():
            found[doc].append({"item_id": held.value.items[item], "cosine": likeness, "copied": copied, "answered": answered, "start": low, "end": high})
        return pa.array(found, kind)

    @F.arrow_udf(FOUND)
    def passages(texts: pa.Array) -> pa.Array:
        return over_slices(search, texts)

    return passages(text.cast("string"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that contain a passage of the benchmark, with the passage."""
    docs = read_table(spark, base, "documents")
    index = build_index(read_table(spark, base, "benchmark"))
    return docs.select("doc_id", F.inline(passages_in(F.col("text"), index)))
