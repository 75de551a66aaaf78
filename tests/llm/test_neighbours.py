"""Partitions, routing and search against comparing all vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfold.llm.neighbours import _top, build_index, nearest_vectors, search, usable
from sparkfold.llm.partitions import balanced_parts, nearest_rows

KINDS = "vec_id long, embedding array<float>, ids string, cell int"


def plain(vectors: dict[int, np.ndarray], queries: list[int], k: int) -> dict[int, list[tuple[int, float]]]:
    """The nearest of each query, by comparing it with every other vector of its size."""
    found = {}
    for q in queries:
        scores = [(float(np.dot(vectors[q].astype(float), v.astype(float))), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q])]
        found[q] = [(i, s) for s, i in sorted(scores, key=lambda x: (-x[0], x[1]))[:k]]
    return found


def groups(n: int, centres: int, width: int = 16, spread: float = 0.3) -> np.ndarray:
    draw = np.random.default_rng(3)
    return (draw.standard_normal((centres, width))[draw.integers(0, centres, n)] + spread * draw.standard_normal((n, width))).astype(np.float32)


def test_parts_are_equal_and_cut_few_links():
    points = groups(1000, 8).astype(float)
    near = nearest_rows(points, points, 10, itself=True)
    part = balanced_parts(near, 8)
    size = np.bincount(part, minlength=8)
    assert size.max() - size.min() <= 3
    drawn = np.random.default_rng(0).permutation(part)
    assert (part[near] != part[:, None]).mean() < 0.5 * (drawn[near] != drawn[:, None]).mean()


def test_top_takes_equal_values_from_the_left():
    scores = np.array([[1.0, 3, 3, 3], [0, 0, 0, 0]])
    row, column = _top(scores, 2)
    assert row.tolist() == [0, 0, 1, 1] and column.tolist() == [1, 2, 0, 1]


def test_grouped_vectors_are_found_in_few_partitions(spark):
    points = groups(6000, 40)
    rows = usable(spark.createDataFrame([(i, p.tolist(), "x", 1) for i, p in enumerate(points)], KINDS))
    index = build_index(rows, 10)
    cells = index.table.select("cell").distinct().count()
    assert cells > 8 and index.probes <= cells / 2
    queries = list(range(0, 6000, 50))
    found = {}
    for r in search(index, rows.where("vec_id % 50 = 0")).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    expected = plain(dict(enumerate(points)), queries, 10)
    assert all([rank for rank, _, _ in sorted(found[q])] == list(range(1, 11)) for q in queries)
    assert all(s == pytest.approx(float(points[q].astype(float) @ points[i].astype(float)), rel=1e-12) for q in queries for _, i, s in found[q])
    hits = [len({i for _, i, _ in found[q]} & {i for i, _ in expected[q]}) for q in queries]
    assert np.mean(hits) / 10 >= 0.9


def test_odd_rows_copies_and_ties(spark):
    """So many partitions are searched that hardly any result differs from the exact one."""
    points = groups(400, 5, width=4)
    vectors = dict(enumerate(points))
    vectors |= {1000 + i: points[0] for i in range(60)} | {2000: np.array([1, 2], np.float32), 2020: np.array([2, -1], np.float32), 2021: np.array([2, -1], np.float32)}
    vectors |= {3000 + i: np.eye(4, dtype=np.float32)[i % 4] for i in range(40)}
    rows = [(i, v.tolist(), "x", 1) for i, v in vectors.items()]
    odd = [(None, [1.0] * 4, "x", 1), (20_000, None, "x", 1), (20_020, [], "x", 1), (20_040, [0.0] * 4, "x", 1), (20_060, [1.0, None, 1.0, 1.0], "x", 1),
           (20_080, [float("nan")] * 4, "x", 1), (20_100, [float("inf"), 1.0, 1.0, 1.0], "x", 1)]
    docs = spark.createDataFrame(rows + rows[:50] + odd, KINDS)
    found = {}
    for r in nearest_vectors(docs, F.col("vec_id") % 20 == 0, 7, recall=1.0).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    expected = plain(vectors, [i for i in vectors if i % 20 == 0], 7)
    assert set(found) == set(expected)
    complete = 0
    for q, near in expected.items():
        complete += [i for _, i, _ in sorted(found[q])] == [i for i, _ in near]
    assert complete >= 0.9 * len(expected)
    assert [i for _, i, _ in sorted(found[2000])] == [2020, 2021]
    assert nearest_vectors(docs.limit(0), F.lit(True), 7).count() == 0
