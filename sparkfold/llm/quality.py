"""Quality rules: text statistics and a decision list learned from labels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.samples import bounded_sample
from sparkfold.llm.text import BYTE_VALUE, mix, per_document, powers, slices, text_bytes, words_of
from sparkfold.sources import read_table

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_letters", "n_lines", "n_distinct"]
#: Labelled documents of each class that the list is learned from.
PER_CLASS = 4000
#: A text with fewer words, or with more than half of them in repeated runs, always fails.
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_LETTER = _UPPER | np.isin(np.arange(256), np.arange(ord("a"), ord("z") + 1)) | (np.arange(256) >= 0xC0)
_MARK = np.isin(np.arange(256), np.frombuffer(b"!?:;=_~@^{}[]/\\", np.uint8))


def _repeated(keys: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each key, how many equal ones its document has before it."""
    order = np.lexsort((keys, doc))
    k, d = keys[order], doc[order]
    new = np.concatenate([[True], (k[1:] != k[:-1]) | (d[1:] != d[:-1])])[:len(k)]
    begin = np.maximum.accumulate(np.where(new, np.arange(len(k)), 0))
    out = np.zeros(len(k), np.int64)
    out[order] = np.arange(len(k)) - begin
    return out


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, offsets = text_bytes(batch["text"])
        words = words_of(batch["text"])
        chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        out = {"n_words": words.count, "word_chars": per_document(chars[words.end] - chars[words.start], words.first)}
        for name, wanted in (("n_symbols", _SYMBOL), ("n_upper", _UPPER), ("n_marks", _MARK), ("n_letters", _LETTER)):
            out[name] = per_document(wanted[data].astype(np.int64), offsets)

        # lines: those with a word are hashed without their line break
        begins = np.zeros(len(data) + 1, bool)
        begins[offsets[:-1]] = True
        begins[1:] |= data == 0x0A
        start = np.flatnonzero(begins[:-1])
        line_doc = np.searchsorted(offsets, start, "right") - 1
        if len(start):
            within = np.arange(len(data)) - np.repeat(start, np.diff(np.append(start, len(data))))
            value = np.where(data == 0x0A, np.uint64(0), BYTE_VALUE[data] * powers(int(within.max()) + 1)[within])
            filled = np.add.reduceat((data > 0x20) | (data < 0x09) | ((data > 0x0D) & (data < 0x20)), start, dtype=np.int64) > 0
            lines, line_doc = np.add.reduceat(value, start)[filled], line_doc[filled]
        else:
            lines = np.zeros(0, np.uint64)
        out["n_lines"] = np.bincount(line_doc, minlength=batch.num_rows)
        out["n_dup_lines"] = np.bincount(line_doc[_repeated(lines, line_doc) > 0], minlength=batch.num_rows)

        # words in three-word windows that their text has twice or more
        h = words.hashes()
        out["n_distinct"] = np.bincount(words.doc[_repeated(h, words.doc) == 0], minlength=batch.num_rows)
        covered = np.zeros(len(h), bool)
        if len(h) > 2:
            at = np.flatnonzero(words.doc[2:] == words.doc[:-2])
            runs = mix(mix(h[at] + np.uint64(1)) + h[at + 1]) + h[at + 2]
            again = _repeated(runs, words.doc[at]) + _repeated(runs[::-1], words.doc[at][::-1])[::-1] > 0
            for i in range(3):
                covered[at[again] + i] = True
        out["n_repeat_words"] = per_document(covered.astype(np.int64), words.first)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(out[c].astype(np.int64)) for c in COUNTS)], ["doc_id", *COUNTS])


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and COUNTS of every whole text; a null text counts as empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _statistics, ", ".join(f"{c} long" for c in ["doc_id", *COUNTS]))


#: What the rules may test: a name and its SQL over COUNTS.
FEATURES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(n_letters, 1)",
    "letter_share": "n_letters / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "distinct_share": "n_distinct / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}

Rule = list[tuple[str, str, float]]


def _covers(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    hit = np.ones(len(rows), bool)
    for name, sign, limit in rule:
        hit &= (rows[name] >= limit) if sign == ">=" else (rows[name] <= limit)
    return hit


def _grow(rows: pd.DataFrame, bad: np.ndarray) -> Rule:
    """Add the test with the largest information gain until only bad rows are left."""
    rule: Rule = []
    inside = np.ones(len(rows), bool)
    while len(rule) < 4 and not bad[inside].all():
        p, n = bad[inside].sum(), inside.sum()
        best = (1e-9, None)
        for name in rows:
            x, y = rows[name].to_numpy()[inside], bad[inside]
            order = np.argsort(x, kind="stable")
            x, y = x[order], y[order]
            cut = np.flatnonzero(np.diff(x)) + 1
            below = np.cumsum(y)[cut - 1]
            for sign, hits, size in (("<=", below, cut), (">=", p - below, n - cut)):
                gain = hits * (np.log2((hits + 1e-9) / size) - np.log2(p / n))
                if len(gain) and gain.max() > best[0]:
                    i = int(gain.argmax())
                    best = (gain[i], (name, sign, float((x[cut[i] - 1] + x[cut[i]]) / 2)))
        if best[1] is None:
            break
        rule.append(best[1])
        inside &= _covers([best[1]], rows)
    return rule


def learn_rules(rows: pd.DataFrame, bad: np.ndarray, precision: float = 0.9, least: int = 5) -> list[Rule]:
    """Decision list by sequential covering: each rule is a conjunction of thresholds for bad rows.

    A rule is grown on two thirds of what earlier rules left, and cut back to
    the length that does best on the other third.  Learning ends when a rule
    covers fewer than ``least`` bad rows or is right less often than ``precision``.
    """
    rules: list[Rule] = []
    left = np.ones(len(rows), bool)
    part = np.random.default_rng(0).random(len(rows)) < 2 / 3
    while bad[left].sum() >= least:
        grow, prune = left & part, left & ~part
        rule = _grow(rows[grow], bad[grow]) if bad[grow].any() else []
        held, worth = rows[prune], []
        for n in range(1, len(rule) + 1):
            hit = _covers(rule[:n], held)
            right = (bad[prune] & hit).sum()
            worth.append((2 * right - hit.sum()) / max(hit.sum(), 1))
        if not rule:
            break
        rule = rule[:int(np.argmax(worth)) + 1]
        hit = _covers(rule, rows) & left
        if (bad & hit).sum() < least or (bad & hit).sum() < precision * hit.sum():
            break
        rules.append(rule)
        left &= ~hit
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The list as one conditional expression over COUNTS: false at the first rule that holds, else true."""
    out = F.lit(True)
    for rule in reversed(rules):
        test = F.expr(" and ".join(f"({FEATURES[name]}) {sign} {limit!r}D" for name, sign, limit in rule))
        out = F.when(test, F.lit(False)).otherwise(out)
    return out


def train(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> list[Rule]:
    """Learn rules for documents with ``quality`` 0 from about ``per_class`` of each label.

    Null labels are ignored.  The sample's ids are bounded by ``per_class``, so
    they are sent to where the texts are.
    """
    sample = bounded_sample(labels.where("quality in (0, 1)").select("doc_id", "quality"), "quality", per_class)
    rows = text_statistics(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left_semi")).join(F.broadcast(sample), "doc_id")
    rows = rows.where(~base_failed()).select("quality", *(F.expr(sql).cast("double").alias(name) for name, sql in FEATURES.items())).toPandas()
    return learn_rules(rows.drop(columns="quality"), (rows["quality"] == 0).to_numpy())


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Statistics of every document with ``base_failed`` and ``kept``, the list's verdict on the others.

    A null or empty text has no words and fails.  Other columns are not read.
    """
    return text_statistics(docs).withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & verdict(rules))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality statistics and verdict of all documents."""
    docs = read_table(spark, base, "documents")
    return judge(docs, train(docs, read_table(spark, base, "labels"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
