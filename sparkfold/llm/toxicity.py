"""Toxic texts by two class-conditional Kneser-Ney models of words and expressions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.samples import bounded_sample, fold
from sparkfold.llm.text import Words, mix, over_slices, per_document, slices, words_of
from sparkfold.sources import read_table

#: Labelled documents of each class that the models are fitted on.
PER_CLASS = 5000
#: A word is spelled as its first bytes, then more of them, then the rest.
PREFIXES = (4, 6, 8, 1 << 30)
LEVELS = [f"upto{i}" for i in range(len(PREFIXES))]
#: After the spelling, a word's expression: it and the word before it.
EXPRESSION = "expression"
DISCOUNT = 0.75
#: Backoff counts that both classes share, for each different way a word or expression goes on.
SHARED = 4.0
#: A toxic text has about one toxic word in so many.
RARE = 100


@dataclass
class ToxicityModel:
    """Log-likelihood ratio by word beginning, word or expression, and the logistic curve over a text's evidence."""

    keys: np.ndarray
    ratios: np.ndarray
    slope: float
    shift: float


def _keys(words: Words) -> list[np.ndarray]:
    """Keys of each word's beginnings, of the word and of its expression."""
    nodes = words.hashes(*PREFIXES)
    before = np.append(np.uint64(0), nodes[-1])[:-1]
    first = words.first[:-1]
    before[first[first < len(before)]] = 0
    return [*nodes, mix(nodes[-1] ^ mix(before + np.uint64(1)))]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of each class a word stands, and an expression; one of the two keys is 0 where the other is counted."""
    for batch in slices(batches):
        words = words_of(batch["text"], letters=True)
        *spelled, expression = (k.view(np.int64) for k in _keys(words))
        rows = pd.DataFrame(dict(zip(LEVELS, spelled)), dtype="int64").assign(**{EXPRESSION: 0, "doc": words.doc})
        pairs = rows.assign(**{EXPRESSION: expression} | {name: 0 for name in LEVELS[:-1]})
        for frame in (rows.drop_duplicates(), pairs.drop_duplicates()):
            frame["toxic"] = np.asarray(batch["toxic"])[frame.pop("doc")]
            counts = frame.assign(n=1).groupby([*LEVELS, EXPRESSION, "toxic"], as_index=False).n.sum()
            yield pa.RecordBatch.from_pandas(counts, preserve_index=False)


def likelihood_ratios(counts: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood ratio (toxic to ordinary) of every word beginning, word and expression in ``counts``.

    ``counts`` has one row per word and per expression: its keys, and how many
    documents of either class it stands in.

    Each step, down a word's spelling and then to the word before it, has a
    Kneser-Ney estimate in either class: the class's own discounted counts, and
    backoff counts that follow how many different words go on that way.  Both
    classes share the backoff counts, so what few documents have says little,
    and an unseen ending of a known stem keeps the stem's ratio.
    """
    words, pairs = counts[counts[EXPRESSION] == 0].assign(up=0), counts[counts[EXPRESSION] != 0]
    known = pd.Series({0: 0.0})
    steps = []
    for level in [*LEVELS, EXPRESSION]:
        if level == EXPRESSION:
            words = pairs.assign(up=pairs[LEVELS[-1]])
        node = words.groupby(["up", level]).agg(ordinary=("ordinary", "sum"), toxic=("toxic", "sum"), types=("toxic", "size")).reset_index()
        ways = node.groupby("up")["types"]
        backoff = SHARED * ways.transform("size")
        shared = backoff * node["types"] / ways.transform("sum")
        ratio = node["up"].map(known)
        for side, sign in (("toxic", 1), ("ordinary", -1)):
            own = np.maximum(node[side] - DISCOUNT, 0)
            ratio += sign * np.log((own + shared) / (own.groupby(node["up"]).transform("sum") + backoff))
        known = pd.Series(ratio.to_numpy(), index=node[level].to_numpy())
        known = known[~known.index.duplicated()]
        steps.append(known)
        words["up"] = words[level]
    # a short word has the same key at several levels; the last is the whole word
    table = pd.concat(steps)
    table = table[~table.index.duplicated(keep="last")].sort_index()
    return table.index.to_numpy(), table.to_numpy()


def _evidence(keys: np.ndarray, ratios: np.ndarray, column: pa.Array) -> np.ndarray:
    """How much likelier each text is, per word, if one word in RARE comes from the toxic model (log scale).

    A word's ratio is that of its longest known part.  Ratios count against the
    text's median: what all its words share, such as its language, is no sign.
    """
    words = words_of(column, letters=True)
    found, open_ = np.zeros(len(words.start)), np.ones(len(words.start), bool)
    if len(keys):
        for node in reversed(_keys(words)):
            at = np.flatnonzero(open_)
            wanted = node[at].view(np.int64)
            i = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            hit = keys[i] == wanted
            found[at[hit]] = ratios[i[hit]]
            open_[at[hit]] = False
    count = words.count
    full = np.flatnonzero(count)
    middle = np.zeros(len(count))
    middle[full] = found[np.lexsort((found, words.doc))][words.first[full] + count[full] // 2]
    likelier = np.log1p(np.expm1(np.minimum(found - middle[words.doc], 50)) / RARE)
    return np.log(np.maximum(per_document(likelier, words.first) / np.maximum(count, 1), 0) + 1e-3)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a one-variable logistic regression, by Newton's steps."""
    scale = x.std() or 1.0
    a = np.stack([x / scale, np.ones_like(x)], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ w))
        h = (a * (p * (1 - p))[:, None]).T @ a + 1e-2 * np.eye(2)
        w += np.linalg.solve(h, a.T @ (y - p) - 1e-2 * w)
    return float(w[0] / scale), float(w[1])


def train(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ToxicityModel:
    """Fit on the texts of ``docs`` that ``labels`` marks with ``toxic`` 0 or 1; nulls are ignored.

    Both classes get equally many documents, ``per_class`` at most, so the
    sample's ids can be sent to where the texts are.  Three quarters of the
    sample are counted; on the rest the logistic curve is fitted.  Expressions
    that only one document has are left out of the model.
    """
    rows = labels.select("doc_id", F.col("toxic").cast("long").alias("toxic")).where("toxic in (0, 1)")
    sample = F.broadcast(bounded_sample(rows, "toxic", per_class, even=True))
    sample = docs.select("doc_id", "text").where("text is not null").join(sample, "doc_id").select(
        "text", "toxic", (F.pmod(F.xxhash64(F.lit("curve"), "doc_id"), F.lit(4)) == 0).alias("curve"))
    keys = [*LEVELS, EXPRESSION]
    words = sample.where("not curve").select("text", "toxic").mapInArrow(_counts, ", ".join(f"{name} long" for name in [*keys, "toxic", "n"]))
    counts = words.groupBy(*keys).agg(F.sum(F.expr("if(toxic = 0, n, 0)")).alias("ordinary"),
                                        F.sum(F.expr("if(toxic = 1, n, 0)")).alias("toxic"))
    counts = counts.where(f"{EXPRESSION} = 0 or ordinary + toxic > 1").toArrow().to_pandas()
    table = likelihood_ratios(counts) if len(counts) else (np.zeros(0, np.int64), np.zeros(0))
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(_evidence(*shared.value, batch["text"])), batch["toxic"]], ["evidence", "toxic"])

    held = sample.where("curve").select("text", "toxic").mapInArrow(evidence, "evidence double, toxic long").toArrow().to_pandas()
    curve = _logistic(held["evidence"].to_numpy(), held["toxic"].to_numpy(float)) if held["toxic"].nunique() == 2 else (1.0, 0.0)
    # the sample has the classes in equal parts, the corpus has not
    sizes = {row["toxic"]: row["count"] for row in rows.groupBy("toxic").count().collect()}
    prior = np.log(sizes.get(1, 1) / sizes.get(0, 1))
    return ToxicityModel(*table, curve[0], curve[1] + prior)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """How likely each whole text is toxic, from 0 to 1.

    The value rises with the difference of the two models' log-likelihoods per
    word, where a toxic text is one that takes a word in RARE from the toxic
    model.  A null text counts as empty; texts without words get the value of no
    difference.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        m = shared.value
        return over_slices(lambda part: pa.array(1 / (1 + np.exp(-(m.slope * _evidence(m.keys, m.ratios, part) + m.shift)))), texts)

    return score(text.cast("string"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of all documents, learned from labels of four folds of five."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    model = train(docs.where(fold() != 0), labels.where(fold() != 0))
    return docs.select("doc_id", (fold() == 0).alias("held_out"), toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
