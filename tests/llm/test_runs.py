"""Runs against a plain version that tries every period at every word."""

from __future__ import annotations

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkfold.llm.runs import find_runs, periodic_runs, run_digests
from sparkfold.llm.text import words_of
from tests.llm.conftest import word_list


def plain_runs(words: list[str], exponent: int = 4, length: int = 6) -> list[tuple[int, int, int]]:
    """(start, length, period) by start, then period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= 2 * period:
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted(((s, n, p) for (s, n), p in found.items() if n >= max(length, exponent * p)), key=lambda r: (r[0], r[2]))


def plain_collapse(words: list[str]) -> str:
    gone = {i for s, n, p in plain_runs(words) for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from("abc"), max_size=40), min_size=1, max_size=4), st.sampled_from([2, 3, 4]), st.integers(1, 8))
def test_same_runs_as_every_period_tried(texts, exponent, length):
    words = words_of(pa.array([" ".join(t) for t in texts]))
    start, end, period = find_runs(words, exponent, length)
    found = [[] for _ in texts]
    for s, e, p in zip(start.tolist(), end.tolist(), period.tolist()):
        doc = int(words.doc[s])
        found[doc].append((s - int(words.first[doc]), e - s, p))
    assert found == [plain_runs(t, exponent, length) for t in texts]


def test_odd_texts_and_collapsed_words(table, odd_rows):
    draw = random.Random(5)
    rows = list(odd_rows)
    for i in range(100, 140):
        head, loop = ([f"w{draw.randrange(30)}" for _ in range(draw.randrange(1, 40))] for _ in range(2))
        rows.append((i, " \n ".join(head + loop * draw.randrange(1, 9) + head)))
    rows += [(200, "ha " * 5), (201, "ha " * 6), (202, " ".join(["a b"] * 4)), (203, " ".join(["a b"] * 4) + " c d" * 4)]
    docs = table([r for r in rows if len(r[1] or "") < 100_000])
    for row in docs.select("text", periodic_runs(F.col("text")).alias("found")).collect():
        words = word_list(row.text)
        assert row.found.n_words == len(words)
        assert [tuple(r) for r in row.found.runs] == plain_runs(words)
        assert row.found.collapsed == plain_collapse(words)
    digests = {r.doc_id: r for r in run_digests(docs.where("doc_id >= 200")).collect()}
    assert [digests[i].n_runs for i in (200, 201, 202, 203)] == [0, 1, 1, 2]
    assert digests[200].start is None and digests[200].runs_sha256 is not None
    assert (digests[203].start, digests[203].length, digests[203].period, digests[203].exponent_milli) == (0, 8, 2, 4000)


def test_one_long_loop_and_no_rows(table):
    text = "x " + "a b a c " * 100_000
    found = table([(1, text)]).select(periodic_runs(F.col("text")).alias("f")).select("f.*").first()
    assert [tuple(r) for r in found.runs] == [(1, 400_000, 4)] and found.collapsed == "x a b a c"
    assert run_digests(table([])).count() == 0
