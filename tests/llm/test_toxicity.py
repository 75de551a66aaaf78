"""Held-out accuracy on documents with made-up rude words, also in endings never seen."""

from __future__ import annotations

import random
import shutil
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sparkfold.llm.toxicity import document_toxicity, toxicity, train
from tests.conftest import SMALL
from tests.llm.conftest import sentence

#: Made-up words that stand for rude ones.
RUDE = ["grobnik", "schlumpfer", "vexator", "dunklor"]


def test_held_out_documents(spark, table, odd_rows):
    draw = random.Random(6)
    rows, labels = [], []
    for i in range(100, 900):
        words = [f"{w}" for w in sentence(draw, 60, 400).replace("w", "word").translate(str.maketrans("0123456789", "abcdefghij")).split()]
        if i % 4 == 0:
            for _ in range(4):
                words[draw.randrange(60)] = draw.choice(RUDE) + ("esque" if i >= 700 else "")
        rows.append((i, " ".join(words)))
        labels.append((i, None, int(i % 4 == 0)))
    labels = spark.createDataFrame(labels + [(1, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    docs = table(rows + odd_rows)
    model = train(docs.where("doc_id < 700"), labels)
    found = {r.doc_id: r.score for r in docs.select("doc_id", toxicity(F.col("text"), model).alias("score")).collect()}
    assert all(0 <= s <= 1 for s in found.values())
    held = range(700, 900)
    assert sum((found[i] >= 0.5) == (i % 4 == 0) for i in held) >= 0.97 * len(held)
    assert found[1] == found[2] == found[3] < 0.5


def test_without_labels_or_rows(spark, table):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = table([(1, "some text"), (2, None)])
    model = train(docs, labels)
    assert len({r[0] for r in docs.select(toxicity(F.col("text"), model)).collect()}) == 1
    assert table([]).select(toxicity(F.col("text"), model)).count() == 0


def test_expressions_of_ordinary_words(spark, table):
    """Made-up texts in which two words are rude only side by side."""
    draw = random.Random(8)
    rows = []
    for i in range(900):
        words = [f"{chr(97 + draw.randrange(20))}{chr(97 + draw.randrange(20))}word" for _ in range(60)]
        pairs = ["rotten fish"] * 3 if i % 3 == 0 else ["rotten", "fish"] * 3
        for pair in pairs:
            words.insert(draw.randrange(len(words)), pair)
        if i % 3:  # never by chance side by side
            words = " ".join(words).replace("rotten fish", "rotten or fish").split(" ")
        rows.append((i, " ".join(words)))
    docs = table(rows)
    labels = spark.createDataFrame([(i, None, int(i % 3 == 0)) for i in range(600)], "doc_id long, quality int, toxic int")
    model = train(docs.where("doc_id < 600"), labels)
    held = docs.where("doc_id >= 600").select("doc_id", toxicity(F.col("text"), model).alias("score")).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 3 == 0) for r in held) >= 0.95 * len(held)


def test_held_out_labels_change_no_score(spark, tmp_path):
    base = f"{SMALL}/../sf0.01"
    for name in ("documents", "labels"):
        shutil.copyfile(f"{base}/{name}.parquet", tmp_path / f"{name}.parquet")
    before = sorted(document_toxicity(spark, str(tmp_path)).collect())
    labels = pq.read_table(f"{base}/labels.parquet")
    rows = [{**r, "toxic": 1 if zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0 else r["toxic"]} for r in labels.to_pylist()]
    pq.write_table(pa.Table.from_pylist(rows, labels.schema), tmp_path / "labels.parquet")
    assert sorted(document_toxicity(spark, str(tmp_path)).collect()) == before
