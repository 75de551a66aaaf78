"""Language of a text by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.samples import bounded_sample, fold
from sparkfold.llm.text import slices
from sparkfold.sources import read_table

FEATURES = 1 << 16
ORDERS = (1, 2, 3)
#: Training documents of each language; a model needs no more.
PER_LANGUAGE = 3000
UNKNOWN = "und"


@lru_cache(1)
def _letters() -> np.ndarray:
    """1 for code points that are letters."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def _grams(column: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Features of each character position for each n-gram order, the offsets of
    the texts in them, and whether a position starts an n-gram (a letter)."""
    column = pc.utf8_lower(pc.fill_null(column, ""))
    length = np.asarray(pc.utf8_length(column)) + 3
    text = "\n\n\n".join(column.to_pylist()) + "\n\n\n"
    code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    letter = _letters()[code]
    code = np.where(letter, code, 0).astype(np.uint64)  # all else is one kind of gap
    before = np.concatenate([[np.uint64(0)], code[:-1]])
    code = code + (before == 0) * np.uint64(1 << 21)  # the first letter of a word differs from the same letter inside
    out, key = [], np.zeros(len(code), np.uint64)
    for n in ORDERS:
        key = key * np.uint64(0x9E3779B97F4A7C15) + np.concatenate([code[n - 1:], np.zeros(n - 1, np.uint64)]) + np.uint64(n)
        out.append(((key * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(48)).astype(np.int64))
    return out, np.concatenate([[0], np.cumsum(length)]), letter


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """n-gram counts by language, summed over the partition."""
    total: dict[str, np.ndarray] = {}
    for batch in slices(batches):
        grams, offsets, letter = _grams(batch["text"])
        langs = batch["lang"].to_pylist()
        for lang in set(langs):
            here = np.repeat([x == lang for x in langs], np.diff(offsets)) & letter
            for g in grams:
                total[lang] = total.get(lang, 0) + np.bincount(g[here], minlength=FEATURES)
    for lang, counts in total.items():
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(counts[at])],
                                         ["lang", "feature", "n"])


def train(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages and the (feature, language) matrix of smoothed log-probabilities.

    ``labelled`` has doc_id, text and lang; rows without text or language are
    ignored.  About ``per_language`` documents of each language are counted, in
    whole.  The matrix has a fixed number of rows, whatever the corpus.
    """
    sample = bounded_sample(labelled.where("text is not null"), "lang", per_language).select("text", "lang")
    counts = sample.mapInArrow(_count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(counts["lang"].unique())
    matrix = np.full((FEATURES, len(langs)), 0.5)
    matrix[counts["feature"], np.searchsorted(langs, counts["lang"].to_numpy(str))] += counts["n"]
    return langs, np.log(matrix / matrix.sum(axis=0)).astype(np.float32) if langs else matrix


def _predict(langs: list[str], model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = model.value
        for batch in slices(batches):
            grams, offsets, letter = _grams(batch["text"])
            known = np.add.reduceat(letter, offsets[:-1], dtype=np.int64) > 0
            score = np.zeros((batch.num_rows, len(langs)))
            at = np.flatnonzero(letter)
            starts = np.searchsorted(at, offsets)
            some = np.flatnonzero(np.diff(starts))
            for g in grams if len(some) and langs else []:
                score[some] += np.add.reduceat(matrix[g[at]], starts[some], axis=0, dtype=np.float64)
            if langs:
                best = score.argmax(axis=1)
                odds = 1 / np.exp(score - score.max(axis=1, keepdims=True)).sum(axis=1)
            else:
                best, odds, known = np.zeros(len(known), int), np.zeros(len(known)), known & False
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([langs[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
                 pa.array(np.where(known, odds, 0.0))], ["doc_id", "lang_pred", "score"])
    return run


def identify(docs: DataFrame, langs: list[str], matrix: np.ndarray) -> DataFrame:
    """(doc_id, lang_pred, score) of every whole text.

    ``score`` is the posterior probability of the predicted language.  A text
    that is null, empty or has no letter gets ``und`` with score 0, as does
    every text when no language was learned.  Other columns are not read.
    """
    model = docs.sparkSession.sparkContext.broadcast(matrix)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _predict(langs, model), "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of all documents, learned from four folds of five."""
    docs = read_table(spark, base, "documents")
    found = identify(docs, *train(docs.where(fold() != 0)))
    return found.select("doc_id", (fold() == 0).alias("held_out"), "lang_pred", "score")
