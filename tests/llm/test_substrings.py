"""Removal of repeated passages against a plain version that looks up every window."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sparkfold.llm.fmindex import WaveletTree
from sparkfold.llm.substrings import remove_repeats
from tests.llm.conftest import sentence, word_list


def plain(rows, width: int):
    first: dict[tuple, int] = {}
    for doc, text in rows:
        words = word_list(text)
        for i in range(len(words) - width + 1 if doc is not None else 0):
            window = tuple(words[i:i + width])
            first[window] = min(first.get(window, doc), doc)
    out = []
    for doc, text in rows:
        words = word_list(text)
        gone = set()
        for i in range(len(words) - width + 1 if doc is not None else 0):
            if first[tuple(words[i:i + width])] < doc:
                gone.update(range(i, i + width))
        out.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def results(docs, width: int, anchor: int):
    return [(r.document.doc_id, *r.repeats) for r in remove_repeats(docs, width, anchor).collect()]


@pytest.mark.parametrize("width,anchor", [(50, 8), (6, 2)])
def test_same_words_go_as_by_looking_up_every_window(table, odd_rows, width, anchor):
    draw = random.Random(width)
    shared = [sentence(draw, n) for n in (width, width + 1, width - 1, 3 * width)]
    rows = list(odd_rows)
    for i in range(100, 180):
        parts = [sentence(draw, draw.randrange(2 * width)) for _ in range(3)] + draw.sample(shared, draw.randrange(3))
        draw.shuffle(parts)
        rows.append((draw.choice((i, -i)), "\n".join(parts)))
    rows += [(300, "again " * 4 * width), (301, "again " * 2 * width), (301, sentence(draw, width)), (302, rows[-1][1])]
    found, expected = results(table(rows), width, anchor), plain(rows, width)
    assert sorted(found, key=lambda r: repr(r)) == sorted(expected, key=lambda r: repr(r))
    assert sum(r[2] for r in found) > 30 * width


def test_rows_keep_all_their_columns(table):
    docs = table([(1, "a b c")])
    assert remove_repeats(docs).select("document.*").collect() == docs.collect()


def test_no_rows(table):
    assert remove_repeats(table([])).count() == 0


def test_wavelet_tree_counts_symbols():
    symbols = np.random.default_rng(0).integers(0, 37, 500)
    tree = WaveletTree(symbols)
    at = np.arange(501)
    for symbol in (0, 5, 36):
        [count] = tree.count(np.full(501, symbol), at)
        assert count.tolist() == [int((symbols[:i] == symbol).sum()) for i in at]
