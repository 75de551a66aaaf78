"""Text statistics against a plain version, and rules that find planted bad documents."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd

from sparkfold.llm.quality import judge, learn_rules, text_statistics, train
from tests.llm.conftest import sentence, word_list


def plain(text: str | None) -> tuple[int, ...]:
    words, lines = word_list(text), [x for x in (text or "").split("\n") if word_list(x)]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    again = Counter(runs)
    covered = {i + k for i, r in enumerate(runs) if again[r] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_statistics_match_a_plain_count(table, odd_rows):
    rows = odd_rows + [(20, "a b c a b c\na\na\n a\n\n#x $"), (21, "x\n\ny\n \n\t\nx\r\nx\r\n"), (22, "a b a b a b"), (23, "<b>a</b> & 5% |")]
    found = text_statistics(table(rows)).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found) == Counter((d, *plain(t)) for d, t in rows)


def test_learned_rules_find_bad_documents(spark, table):
    draw = random.Random(2)
    rows, labels = [], []
    for i in range(600):
        words = sentence(draw, 80).split()
        if i % 3 == 0:  # made-up junk: signs between the words
            words = [w + ("#" if draw.random() < 0.4 else "") for w in words]
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 3 != 0), None))
    labels = spark.createDataFrame(labels + [(None, 0, 0), (1, None, 1)], "doc_id long, quality int, toxic int")
    docs = table(rows + [(900, None), (901, "few words")])
    rules = train(docs.where("doc_id < 400"), labels)
    found = {r.doc_id: r for r in judge(docs, rules).collect()}
    held = range(400, 600)
    assert np.mean([found[i].kept == (i % 3 != 0) for i in held]) > 0.97
    assert not found[900].kept and found[900].base_failed and not found[901].kept


def test_without_labels_only_the_base_rules_judge(spark, table):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = table([(1, sentence(random.Random(1), 60)), (2, "short")])
    assert {r.doc_id: r.kept for r in judge(docs, train(docs, labels)).collect()} == {1: True, 2: False}
    assert judge(table([]), []).count() == 0


def test_rules_are_conjunctions():
    draw = np.random.default_rng(0)
    rows = pd.DataFrame({"words": draw.random(2000), "upper_share": draw.random(2000)})
    bad = ((rows["words"] > 0.6) & (rows["upper_share"] < 0.5)).to_numpy()
    [first, *_] = learn_rules(rows, bad)
    assert {(name, sign) for name, sign, _ in first} == {("words", ">="), ("upper_share", "<=")}
