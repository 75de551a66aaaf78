"""The backoff model: probabilities add up to one, and whole texts score as token by token."""

from __future__ import annotations

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from sparkfold.llm.ngrams import _key, discounts, fit, score
from tests.llm.conftest import word_list


def test_probabilities_of_next_words_add_up_to_one(table):
    draw = random.Random(8)
    docs = table([(i, " ".join(f"w{int(40 * draw.random() ** 3)}" for _ in range(30))) for i in range(100)])
    model = fit(docs)
    words = {r.word: r.p for r in model.words.collect()}
    assert sum(words.values()) + model.unseen == pytest.approx(1)
    after: dict[int, list] = {}
    for r in model.pairs.collect():
        after.setdefault(r.before, []).append(r)
    for pairs in after.values():
        rest = 1 - sum(words[r.word] for r in pairs)
        assert sum(r.p for r in pairs) + pairs[0].backoff * rest == pytest.approx(1)


@pytest.mark.parametrize("common", [1 << 20, 50])
def test_scores_match_a_token_by_token_sum(table, odd_rows, common):
    training = [(i, "the cat sat on the mat the cat ran" if i % 2 else "a dog ran on") for i in range(20)] + odd_rows
    rows = training + [(50, "The CAT flew"), (51, "nothing known here"), (52, "the cat ran")]
    model = fit(table(training), common)
    found = score(table(rows), model).collect()
    counts = Counter(t for _, text in training for t in [*word_list(text, lower=True), None])
    total = sum(counts.values())
    assert (model.tokens, model.kinds) == (total, len(counts))

    def base(text):
        tokens = [*word_list(text, lower=True), None]
        return len(tokens), sum(t in counts for t in tokens), sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens)
    expected = sorted((d is None, d or 0, *base(text)) for d, text in rows)
    for (_, doc, n, known, log), r in zip(expected, sorted(found, key=lambda r: (r.doc_id is None, r.doc_id or 0, r.n_tokens, r.n_known, r.base_score))):
        assert (r.doc_id or 0, r.n_tokens, r.n_known) == (doc, n, known)
        assert r.base_score == pytest.approx(log)
        assert r.score < 0


def test_every_pair_counts_however_rare(table):
    draw = random.Random(9)
    training = [(i, " ".join(f"w{int(60 * draw.random() ** 2)}" for _ in range(40))) for i in range(50)] + [(90, "seldom met")]
    rows = training[:5] + [(90, "seldom met"), (91, "met seldom w1 new")]
    pairs = Counter(p for _, text in training for p in zip([None, *text.split()], [*text.split(), None]))
    found = []
    for common in (1 << 20, 20):  # tasks hold all words and pairs, or only a few
        model = fit(table(training), common)
        assert sorted(r.n for r in model.pairs.collect()) == sorted(pairs.values())
        found.append({r.doc_id: r.score for r in score(table(rows), model).collect()})
    assert found[0] == pytest.approx(found[1])
    assert found[0][90] > -6


@pytest.mark.parametrize("common", [1 << 20, 30])
def test_scores_are_those_of_a_plain_backoff_sum(table, common):
    draw = random.Random(10)
    training = [(i, " ".join(f"w{int(300 * draw.random() ** 3)}" for _ in range(40))) for i in range(80)]
    rows = training[:5] + [(90, "w0 w1 new w0 w299"), (91, "new new"), (92, None)]
    chain = lambda text: [None, *(text or "").split(), None]
    n = Counter(t for _, text in training for t in chain(text)[1:])
    pairs = Counter(p for _, text in training for p in zip(chain(text), chain(text)[1:]))
    left = lambda counts: [*discounts(Counter(counts.values())), *[1.0] * max(counts.values())]
    word_share, pair_share = left(n), left(pairs)
    p = {t: c * word_share[c] / (n.total() + 0.5) for t, c in n.items()}
    given = {pair: c * pair_share[c] / (n[pair[0]] + 0.5) for pair, c in pairs.items()}
    after = {b: [w for a, w in pairs if a == b] for b in n}
    backoff = {b: (1 - sum(given[b, w] for w in words)) / (1 - sum(p[w] for w in words)) for b, words in after.items()}
    unseen = 1 - sum(p.values())
    expected = {d: sum(math.log10(given.get(pair) or backoff.get(pair[0], 1) * p.get(pair[1], unseen)) for pair in zip(chain(text), chain(text)[1:])) for d, text in rows}
    assert {r.doc_id: r.score for r in score(table(rows), fit(table(training), common)).collect()} == pytest.approx(expected)


def test_tables_on_disk_stay_smaller_than_the_texts(spark, table):
    draw = random.Random(11)
    training = [(i, " ".join(f"word{int(3000 * draw.random() ** 3)}" for _ in range(400))) for i in range(500)]
    folder = Path(spark.conf.get("spark.checkpoint.dir"))
    used = lambda: sum(f.stat().st_size for f in folder.rglob("*.parquet"))
    before = used()
    assert score(table(training), fit(table(training), 1000)).count() == 500
    assert used() - before < sum(len(text) for _, text in training)


def test_keys_of_pairs_of_common_words_differ():
    before, word = (v.ravel().astype(np.uint64) for v in np.meshgrid(np.arange(2000), np.arange(2000)))
    assert len(np.unique(_key(before, word))) == len(word)


def test_word_order_helps(table):
    model = fit(table([(i, "the cat sat on the mat") for i in range(20)]))
    same, other = score(table([(1, "the cat sat"), (2, "sat cat the")], extra=False), model).orderBy("doc_id").collect()
    assert same.score > same.base_score and same.score > other.score


def test_discounts_free_the_share_of_words_seen_once():
    counts = {r: int(10000 / r ** 2.2) for r in range(1, 7)}
    share = discounts(counts)
    assert all(0 < s <= 1 for s in share)
    freed = sum(counts[r] * r * (1 - share[r]) for r in range(1, 6))
    assert freed == pytest.approx(counts[1], rel=1e-6)


def test_no_rows(table):
    model = fit(table([]))
    assert score(table([]), model).count() == 0
    [row] = score(table([(1, "unseen words")]), model).collect()
    assert (row.n_tokens, row.n_known) == (3, 0) and math.isfinite(row.score)
