"""Planted copies and rewordings of benchmark passages are found, other documents aren't."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkfold.llm.decontamination import build_index, common_order, passages_in
from tests.llm.conftest import sentence

#: Made-up words without digits, since passages are compared by their letters.
LETTERS = str.maketrans("0123456789", "abcdefghij")


def prose(draw: random.Random, n: int) -> str:
    return sentence(draw, n).translate(LETTERS)


def found_in(docs, index):
    return {(r.doc_id, r.item_id) for r in docs.select("doc_id", F.inline(passages_in(F.col("text"), index))).collect()}


def test_planted_passages_are_found(spark, table, odd_rows):
    draw = random.Random(11)
    items = [(i, f"{prose(draw, 25)}? {prose(draw, 5)}.") for i in range(30)]
    rows = [(i, prose(draw, 200)) for i in range(100, 200)] + odd_rows
    expected = set()
    for i in range(30):
        words = items[i][1].split()
        if i % 3 == 1:
            words = [w.upper() + "," for w in words]
        if i % 3 == 2:  # every sixth word of the question is another, the answer stays
            words = [prose(draw, 1) if k % 6 == 0 and k < 25 else w for k, w in enumerate(words)]
        rows.append((300 + i, " ".join([prose(draw, draw.randrange(200)), *words, prose(draw, draw.randrange(200))])))
        expected.add((300 + i, i))
    passages = spark.createDataFrame(items + [(90, None), (91, ""), (92, "?!"), items[0]], "item_id long, text string")
    docs = table(rows)
    assert found_in(docs, build_index(passages)) == expected


def test_widespread_passages_and_common_words_are_found(spark, table):
    draw = random.Random(12)
    common = [prose(draw, 1) for _ in range(40)]
    # one passage stands in half of the documents, one has only words that most documents have
    items = [(i, prose(draw, 30)) for i in range(40)] + [(50, " ".join(draw.choices(common, k=30)))]
    rows, expected = [], set()
    for i in range(100, 300):
        words = [draw.choice(common) if draw.random() < 0.5 else prose(draw, 1) for _ in range(160)]
        for item, here in ((0, i % 2), (50, i % 20 == 0)):
            if here:
                at = draw.randrange(160)
                words[at:at] = dict(items)[item].split()
                expected.add((i, item))
        rows.append((i, " ".join(words)))
    assert found_in(table(rows), build_index(spark.createDataFrame(items, "item_id long, text string"))) == expected


def test_no_passages_or_documents(spark, table):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = table([(1, "some text"), (2, None)])
    assert found_in(docs, build_index(none)) == set()
    some = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    assert found_in(table([]), build_index(some)) == set()


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 4), max_size=20), st.lists(st.integers(0, 4), max_size=20))
def test_common_order_is_the_longest_common_subsequence(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before, row = row, [0]
        for j, y in enumerate(b):
            row.append(before[j] + 1 if x == y else max(before[j + 1], row[j]))
    assert common_order(a, b) == row[-1]


@pytest.mark.parametrize("n,length", [(3000, 40), (60, 800)])
def test_copies_are_found_with_many_and_with_long_passages(spark, n, length):
    """Made-up words, the first of which are far more frequent than the others."""
    draw = np.random.default_rng(1)
    vocabulary = np.array(["".join(chr(97 + c) for c in draw.integers(0, 26, 7)) for _ in range(20_000)])
    share = 1 / np.arange(1, 20_001)
    text = lambda n: " ".join(vocabulary[draw.choice(20_000, n, p=share / share.sum())])
    passages = [text(length) for _ in range(n)]
    index = build_index(spark.createDataFrame(list(enumerate(passages)), "item_id long, text string"))
    copied = {100 + i: i * (n // 60) for i in range(60)}
    rows = [(doc, f"{text(150 + doc % 16)} {passages[item]} {text(150)}") for doc, item in copied.items()] + [(i, text(300)) for i in range(60)]
    found = found_in(spark.createDataFrame(rows, "doc_id long, text string"), index)
    assert len(found & set(copied.items())) >= 0.9 * len(copied) and found <= set(copied.items())
