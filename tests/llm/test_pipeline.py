"""The pipeline drops what was planted and keeps clean documents."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.conftest import sentence
from tests.llm.test_toxicity import RUDE

LETTERS = str.maketrans("0123456789", "abcdefghij")


def write(folder, docs, benchmark, labels):
    for name, rows in (("documents", docs), ("benchmark", benchmark), ("labels", labels)):
        rows.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_all_stages(spark, table, odd_rows, tmp_path):
    draw = random.Random(12)
    prose = lambda n: sentence(draw, n).translate(LETTERS)
    rows = [(i, prose(150)) for i in range(100, 400)]
    toxic = [(i, " ".join([prose(40), *draw.choices(RUDE, k=6), prose(40)])) for i in range(400, 500)]
    passage = f"{prose(25)}? {prose(5)}."
    shared = prose(70)
    planted = [(600, rows[0][1]), (601, f"{prose(80)} {passage} {prose(80)}"), (602, f"{prose(80)} {shared}"), (603, f"{shared} {prose(80)}")]
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i >= 400)) for i in range(200, 480)], "doc_id long, quality int, toxic int")
    base = write(tmp_path, table(rows + toxic + planted + odd_rows), benchmark, labels)
    found = corpus_pipeline.run(spark, base).toPandas()
    kept = set(found["doc_id"].dropna())
    assert {i for i, _ in rows} <= kept
    assert not kept & {i for i, _ in toxic} and not kept & {600, 601}
    assert {602, 603} <= kept
    size = found.groupby("doc_id")["length"].sum()
    assert size[603] < 0.7 * size[602]


def test_empty_tables(spark, table, tmp_path):
    base = write(tmp_path, table([]), spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert corpus_pipeline.run(spark, base).count() == 0
    assert 4 <= len(corpus_pipeline.STAGES) <= 5
