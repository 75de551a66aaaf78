"""Small document tables for the tests of the text operators."""

from __future__ import annotations

import random
import re

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns that the operators also use inside; made up to clash with them.
CLASHING = {"row": "x", "print": 1, "words": "y", "component": 2, "length": 3, "spans": "z", "repeats": 4, "left": 5, "_rank": 6}


def sentence(draw: random.Random, n: int, vocabulary: int = 5000) -> str:
    """``n`` made-up words."""
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))


def word_list(text: str | None, lower: bool = False) -> list[str]:
    if lower:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="session")
def table(spark):
    """Builds documents from (doc_id, text) or longer tuples, with clashing extra columns."""
    def build(rows, extra: bool = True):
        rows = [(*row, *("en", "web")[len(row) - 2:], len(row[1] or "")) for row in rows]
        docs = spark.createDataFrame(rows, DOCUMENTS)
        return docs.selectExpr("*", *(f"{value!r} as `{name}`" for name, value in CLASHING.items())) if extra else docs
    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Null and repeated ids, null, empty and blank texts, equal rows, odd white space and one long text."""
    draw = random.Random(7)
    long = sentence(draw, 60_000, 300)
    return [(1, None), (2, ""), (3, " \t\n "), (4, "one"), (4, "one"), (4, "two words"), (None, "no id here"), (None, None), (5, "Größe É ŉ 語 😀  x y"),
            (6, "a\x0bb\x0cc\rd\x1ce\x85f"), (7, long), (8, long + " end"), (9, "A b C a B c"), (10, "a B c A b C"), (-3, "one")]
