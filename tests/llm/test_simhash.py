"""Fingerprints and groups against a plain version that compares all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkfold.llm.simhash import forest, near_duplicates
from tests.llm.conftest import sentence, word_list


def plain_print(text: str | None, size: int = 3) -> int:
    words = word_list(text, lower=True)
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[tuple[int | None, int]]) -> list[int | None]:
    group = list(range(len(prints)))
    for i, (_, a) in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j][1]).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((d for (d, _), h in zip(prints, group) if h == g and d is not None), default=None) for g in group}
    return [least[g] for g in group]


def test_same_groups_as_all_pairs(table, odd_rows):
    draw = random.Random(3)
    rows = list(odd_rows)
    for i in range(100, 160):
        words = sentence(draw, 150).split()
        rows.append((i, " ".join(words)))
        for copy in range(i % 4):  # near copies with one to three other words
            changed = list(words)
            for _ in range(copy + 1):
                changed[draw.randrange(len(words))] = "other"
            rows.append((1000 * (copy + 1) - i, " ".join(changed)))
    found = near_duplicates(table(rows)).collect()
    prints = [(d, plain_print(text)) for d, text in rows]
    expected = [(d, p, g) for (d, p), g in zip(prints, plain_groups(prints))]
    key = lambda r: tuple((x is not None, x or 0) for x in r)
    assert sorted(((r.doc_id, r["print"] % 2**64, r.component_id) for r in found), key=key) == sorted(expected, key=key)
    assert len({r.component_id for r in found}) < len(rows) - 30


def test_no_rows(table):
    assert near_duplicates(table([])).count() == 0


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 2**10 - 1), unique=True, max_size=40))
def test_forest_joins_what_all_pairs_join(prints):
    a, b = forest(np.array(prints, np.uint64), 3)
    assert len(a) < max(len(prints), 1)
    part = {p: p for p in prints}

    def root(x):
        while part[x] != x:
            x = part[x]
        return x
    for x, y in zip(a.tolist(), b.tolist()):
        assert (x ^ y).bit_count() <= 3
        part[root(x)] = root(y)
    assert all(root(x) == root(y) for x in prints for y in prints if (x ^ y).bit_count() <= 3)
