"""Languages of held-out documents made of different letters."""

from __future__ import annotations

import random

from sparkfold.llm.language import identify, train

#: Made-up languages: the syllables of their words.
SYLLABLES = {"aa": ["ka", "lo", "mi", "nu"], "bb": ["sch", "ei", "ung", "zen"], "cc": ["да", "не", "ло", "ст"]}


def text(draw: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def test_held_out_documents_get_their_language(table, odd_rows):
    draw = random.Random(4)
    rows = [(i, text(draw, lang, 12), lang) for i in range(200, 500) for lang in [draw.choice(list(SYLLABLES))]]
    docs = table(rows + [(i, t, None) for i, t in odd_rows])
    model = train(docs.where("doc_id < 400"))
    assert model[0] == list(SYLLABLES)
    found = {r.doc_id: r for r in identify(docs, *model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows if i >= 400)
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (1, 2, 3))
    assert all(0 <= r.score <= 1 for r in found.values())
    assert identify(docs, *model).count() == docs.count()


def test_nothing_learned(table):
    found = identify(table([(1, "some text")]), *train(table([])))
    assert [(r.lang_pred, r.score) for r in found.collect()] == [("und", 0.0)]
    assert identify(table([]), *train(table([(1, "ab", "aa")]))).count() == 0
