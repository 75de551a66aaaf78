"""A Katz backoff language model of words and pairs of words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.samples import fold
from sparkfold.llm.text import mix, per_document, slices, words_of
from sparkfold.session import scratch_path, shared_dir
from sparkfold.sources import read_table

#: Words, and pairs of them, that make up at least one in so many of all tokens
#: are common: there can be no more of them than that, so tasks can hold them.
#: All others are dealt out.
COMMON = 1 << 20
#: Counts up to this one are discounted.
DISCOUNTED = 5
#: The token that ends a text; it also stands before the first word.
END = np.uint64(0x7FFFFFFFFFFFFFFF)
#: A common word's code is its place among them, another word's code its hash with this bit.
RARE = np.uint64(1 << 63)
#: Tokens counted or looked up together, and those for each part of the pairs.
PIECE, PART = 1 << 20, 1 << 22
#: What a text, or some of its words and pairs, adds to its scores.
SUMS = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("log", pa.float64()), ("plain", pa.float64())])
#: That, or words and pairs still to look up.
DEALT = pa.schema([("part", pa.int32()), ("size", pa.int64()), ("data", pa.binary()), *SUMS])


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, and the texts' offsets in them."""
    words = words_of(column, lower=True)
    return np.insert(words.hashes(), words.first[1:], END), words.first + np.arange(len(words.first))


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each wanted value in sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One hash for two codes; pairs of a word and common ones lie together in its order."""
    return mix(before) ^ word


def _pieces(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Put arrays of a row for each column together until they hold PIECE values in a row."""
    held, size = [], 0
    for values in arrays:
        held.append(values)
        size += values.shape[1]
        if size >= PIECE:
            yield np.concatenate(held, axis=1)
            held, size = [], 0
    if size:
        yield np.concatenate(held, axis=1)


def _dealt(values: np.ndarray, by: np.ndarray, parts: int) -> pa.RecordBatch:
    """A row for each part with its columns of ``values``, compressed.

    ``by`` is the code whose pairs belong together if it is a rare word's;
    pairs of common words, which can be very many for one word, are spread.
    The bytes of a place stand together, as the high ones are mostly the same.
    """
    part = (mix(np.where(by >= RARE, by, _key(*values[:2]))) % np.uint64(parts)).astype(np.min_scalar_type(parts))
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    values = np.take(values, order, axis=1).view(np.uint8).reshape(len(values), -1, 8).transpose(0, 2, 1)
    full = np.flatnonzero(np.diff(edges))
    data = [pa.compress(values[:, :, edges[k]:edges[k + 1]].tobytes(), "zstd", asbytes=True) for k in full]
    return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(np.diff(edges)[full]), pa.array(data, pa.binary())], ["part", "size", "data"])


def _opened(data: bytes, size: int, columns: int) -> np.ndarray:
    """The values of one row of ``_dealt``."""
    values = np.frombuffer(pa.decompress(data, 8 * columns * size, "zstd"), np.uint8).reshape(columns, 8, size)
    return np.ascontiguousarray(values.transpose(0, 2, 1)).view(np.uint64)[:, :, 0]


def _summed(pairs: np.ndarray) -> np.ndarray:
    """Distinct pairs in the order of their keys, with the sums of their counts; rows: before, word, n."""
    pairs = np.take(pairs, np.argsort(_key(*pairs[:2])), axis=1)
    first = np.flatnonzero(np.append(True, (pairs[:2, 1:] != pairs[:2, :-1]).any(axis=0)))
    return np.vstack([pairs[:2, first], np.add.reduceat(pairs[2], first)])


def _filled(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    """A batch of the schema; columns that aren't given are null."""
    rows = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in schema], schema=schema)


def _ddl(schema: pa.Schema) -> str:
    kinds = {pa.int32(): "int", pa.int64(): "long", pa.float64(): "double", pa.binary(): "binary"}
    return ", ".join(f"{f.name} {kinds[f.type]}" for f in schema)


def _columns(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Columns of whole numbers as rows of one array."""
    return np.stack([np.asarray(c).astype(np.int64, copy=False) for c in table.columns]).view(np.uint64)


def discounts(counts: dict[int, int]) -> np.ndarray:
    """Share of each count from 0 to DISCOUNTED that Good-Turing estimation leaves.

    ``counts[r]`` is the number of kinds seen r times.  The discounts free as
    much as the kinds seen once make up.  Where the counts are too few for
    that, half a count is taken off each instead.
    """
    r = np.arange(1, DISCOUNTED + 1)
    n = np.array([counts.get(int(i), 0) for i in range(1, DISCOUNTED + 2)], float)
    plain = (r - 0.5) / r
    if (n > 0).all():
        rest = (DISCOUNTED + 1) * n[-1] / n[0]
        found = ((r + 1) * n[1:] / (r * n[:-1]) - rest) / (1 - rest) if rest < 1 else plain
        if ((found > 0) & (found < 1)).all():
            return np.append(1.0, found)
    return np.append(1.0, plain)


def _discounted(n, share: np.ndarray):
    """The count ``n``, a column's name or an array, times its discount."""
    if isinstance(n, np.ndarray):
        return n * np.append(share, 1.0)[np.minimum(n, len(share)).astype(np.int64)]
    left = F.lit(1.0)
    for r in range(1, len(share)):
        left = F.when(F.col(n) == r, float(share[r])).otherwise(left)
    return F.col(n) * left


def _backoff(given, n, p):
    """Weight after a word: what its pairs leave, over what their words leave of the word probabilities.

    ``given``: sum of the pairs' discounted counts; ``n``: the word's count;
    ``p``: sum of the probabilities of the words that follow it.
    """
    return (1 - given / (n + 0.5)) / (1 - p)


@dataclass
class Estimates:
    """What tasks hold of a model: the common words in the order of their hashes, and the discounts."""

    words: np.ndarray
    n: np.ndarray
    backoff: np.ndarray
    tokens: int
    word_share: np.ndarray
    pair_share: np.ndarray

    def codes(self, tokens: np.ndarray) -> np.ndarray:
        at, common = _lookup(self.words, tokens)
        return np.where(common, at.astype(np.uint64), tokens | RARE)

    def p(self, n):
        # one half of a token more than there are keeps something for unseen words in any case
        return _discounted(n, self.word_share) / (self.tokens + 0.5)

    def gains(self, n: np.ndarray, n_word: np.ndarray, n_before: np.ndarray, backoff: np.ndarray) -> np.ndarray:
        """log10 of the probabilities of pairs over what backoff would give."""
        return np.log10(_discounted(n, self.pair_share) / (n_before + 0.5) / (backoff * self.p(n_word)))


class _Part:
    """One part of the pairs: all those of its rare first words, and its share of those of common ones."""

    def __init__(self, pairs: np.ndarray, held: Estimates):
        before, word, n, n_word = pairs
        rare = before >= RARE
        self.words, at = np.unique(before[rare], return_inverse=True)
        total = lambda values: np.bincount(at, values[rare], len(self.words))
        self.n = total(n)
        backoff = _backoff(total(_discounted(n, held.pair_share)), self.n, total(held.p(n_word)))
        self.logs = np.log10(held.p(self.n) * backoff)
        both = np.empty((2, len(n)))
        both[:, rare] = self.n[at], backoff[at]
        common = before[~rare].astype(np.int64)
        both[:, ~rare] = held.n[common], held.backoff[common]
        keys = _key(before, word)
        order = np.argsort(keys)
        self.keys, self.gains = keys[order], held.gains(n, n_word, *both)[order]

    def sums(self, before: np.ndarray, word: np.ndarray, row: np.ndarray, unseen: float) -> list[np.ndarray]:
        """For each row the known ones among its rare words, and what they and its pairs add to ``log`` and ``plain``."""
        log, plain, known = np.zeros(len(row)), np.zeros(len(row)), np.zeros(len(row), np.int64)
        keys = _key(before, word)
        order = np.argsort(keys)  # a search in order is several times faster
        at, found = _lookup(self.keys, keys[order])
        log[order[found]] = self.gains[at[found]]
        rare = np.flatnonzero(before >= RARE)
        at, found = _lookup(self.words, before[rare])
        old, new, at = rare[found], rare[~found], at[found]
        known[old] = 1
        log[old] += self.logs[at]
        log[new] += np.log10(unseen)
        plain[old] = np.log10(self.n[at] + 0.5)
        plain[new] = np.log10(0.5)
        first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        return [row[first].view(np.int64), *(np.add.reduceat(v, first) for v in (known, log, plain))]


class KatzModel:
    """The table of an estimated model's pairs and what tasks hold of it.

    ``words``: word (its code), n, p (its probability), backoff (weight after it), common.
    ``pairs``: before, word, n, p (given the word before), backoff (of the word
    before), gain (log10 of p over what backoff would give), common.

    Every token of a text is followed by one and follows one, since the end also
    stands before the first word.  So a text's log-probability is the sum of
    log10(p * backoff) over its tokens and of the gains of its pairs.
    """

    def __init__(self, counts: DataFrame, held: Estimates, kinds: int, unseen: float, common: int, parts: int):
        self.counts, self.held, self.tokens, self.kinds, self.unseen, self.parts = counts, held, held.tokens, kinds, unseen, parts
        self.often = F.col("n") * common >= held.tokens
        before, word, n, n_word = _columns(counts.where(self.often).toArrow())
        keys, first = _key(before, word), before.astype(np.int64)
        order = np.argsort(keys)
        self.known = keys[order], held.gains(n, n_word, held.n[first], held.backoff[first])[order]

    @property
    def words(self) -> DataFrame:
        words = _after(self.counts, self.held).withColumnRenamed("before", "word")
        return words.select("word", "n", self.held.p("n").alias("p"), "backoff", self.often.alias("common"))

    @property
    def pairs(self) -> DataFrame:
        pairs = self.counts.join(_after(self.counts, self.held).withColumnRenamed("n", "n_before"), "before")
        pairs = pairs.withColumn("p", _discounted("n", self.held.pair_share) / (F.col("n_before") + 0.5))
        return pairs.select("before", "word", "n", "p", "backoff", F.log10(F.col("p") / (F.col("backoff") * self.held.p("n_word"))).alias("gain"), self.often.alias("common"))


def _after(pairs: DataFrame, held: Estimates) -> DataFrame:
    """Count and backoff weight of each word; it stands before another one as often as it stands anywhere."""
    weight = _backoff(F.sum(_discounted("n", held.pair_share)), F.sum("n"), F.sum(held.p("n_word")))
    return pairs.groupBy("before").agg(F.sum("n").alias("n"), weight.alias("backoff"))


def fit(docs: DataFrame, common: int = COMMON) -> KatzModel:
    """Estimate the model from all texts of ``docs`` (null: empty) and write its table.

    Every word and every pair of neighbouring words is counted.  Counts up to
    DISCOUNTED are lowered by Good-Turing discounts, and what that frees goes to
    words never seen.  After each word the backoff weight is what its pairs
    leave, over what the same words leave of the word probabilities, so that the
    probabilities of all next words add up to one.  Tasks hold the words and
    pairs that make up at least one in ``common`` tokens; that changes no score.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    path = scratch_path(spark, "ngrams")
    texts = docs.select(F.col("text").cast("string").alias("text"))

    def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (token,) in _pieces(_tokens(batch["text"])[0][None] for batch in slices(batches)):
            word, n = np.unique(token, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    texts.mapInArrow(word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{path}/word_counts")
    counts = spark.read.schema("word long, n long").parquet(f"{path}/word_counts")
    n, words = _columns(counts.groupBy("n").count().toArrow()).astype(np.int64)
    tokens, kinds = int(n @ words), int(words.sum())
    often, n_often = _columns(counts.where(F.col("n") * common >= tokens).toArrow())
    order = np.argsort(often)
    held = Estimates(often[order], n_often[order], np.ones(len(often)), tokens, discounts(dict(zip(n.tolist(), words.tolist()))), np.ones(1))
    unseen = 1 - float(held.p(n) @ words)
    parts = max(2 * spark.sparkContext.defaultParallelism, tokens // PART + 1)
    shared = spark.sparkContext.broadcast(held)

    def pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs() -> Iterator[np.ndarray]:
            for batch in slices(batches):
                word = shared.value.codes(_tokens(batch["text"])[0])
                yield np.stack([np.roll(word, 1), word, np.ones_like(word)])
        for piece in map(_summed, _pieces(pairs())):
            yield _dealt(piece, piece[1], parts)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [_opened(data.as_py(), size.as_py(), 3) for batch in batches for size, data in zip(batch["size"], batch["data"])]
        if not held:
            return
        before, word, n = _summed(np.concatenate(held, axis=1))
        rare = word >= RARE
        n_word = np.empty_like(n)
        n_word[~rare] = shared.value.n[word[~rare].astype(np.int64)]
        _, at = np.unique(word[rare], return_inverse=True)
        n_word[rare] = np.bincount(at, n[rare])[at] if len(at) else 0  # all pairs that end in a rare word are here
        table = pa.RecordBatch.from_arrays([pa.array(v.view(np.int64)) for v in (before, word, n, n_word)], ["before", "word", "n", "n_word"])
        for at in range(0, len(n), 1 << 16):
            yield table.slice(at, 1 << 16)

    columns = "before long, word long, n long, n_word long"
    (texts.mapInArrow(pair_counts, "part int, size long, data binary").repartitionById(parts, "part")
     .mapInArrow(merged, columns).write.option("compression", "zstd").parquet(f"{path}/pair_counts"))
    pairs = spark.read.schema(columns).parquet(f"{path}/pair_counts")
    few = pairs.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect()
    held.pair_share = discounts({r.n: r["count"] for r in few})
    # the codes of common words are the ones without a sign
    after = _after(pairs.where("before >= 0"), held).select("before", "backoff").toArrow()
    held.backoff[after["before"].to_numpy()] = after["backoff"].to_numpy()
    return KatzModel(pairs, held, kinds, unseen, common, parts)


def score(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Log-probability of every whole text, its end included.

    A token after another has the pair's probability if the pair is in the
    model, else its own times the backoff weight of the one before.  Common
    words and pairs are looked up where the text is; the others are dealt out
    together with the model's pairs.  Returns doc_id, n_tokens, n_known (tokens
    seen in training), ``score`` and ``base_score``, that of single words with
    half a count added to each.  A null text counts as empty and is its end
    alone.  Repeated rows stay repeated; other columns are not read.
    """
    shared_dir(docs.sparkSession)
    parts, unseen = model.parts, model.unseen
    shared = docs.sparkSession.sparkContext.broadcast((model.held, model.known))
    total = float(np.log10(model.tokens + 0.5 * (model.kinds + 1)))

    def model_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(_columns(batch) for batch in batches if batch.num_rows):
            yield _dealt(piece, piece[0], parts)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, (pairs, gains) = shared.value
        logs, plains = np.log10(held.p(held.n) * held.backoff), np.log10(held.n + 0.5)
        own = []

        def others() -> Iterator[np.ndarray]:
            for batch in slices(batches):
                token, first = _tokens(batch["text"])
                word = held.codes(token)
                before = np.roll(word, 1)
                common = word < RARE
                at = word[common].astype(np.int64)
                log, plain = np.zeros(len(word)), np.zeros(len(word))
                log[common], plain[common] = logs[at], plains[at]
                at, paired = _lookup(pairs, _key(before, word))
                log[paired] += gains[at[paired]]
                row = np.asarray(batch["row"]).view(np.uint64)
                sums = (per_document(v, first) for v in (common.astype(np.int64), log, plain))
                own.append(_filled({"part": pa.array((mix(row) % np.uint64(parts)).astype(np.int32)), "row": batch["row"], "doc_id": batch["doc_id"],
                                    "n_tokens": np.diff(first), **dict(zip(("n_known", "log", "plain"), sums))}, DEALT))
                yield np.stack([before, word, np.repeat(row, np.diff(first))])[:, ~paired]

        for piece in _pieces(others()):
            piece = _dealt(piece, piece[0], parts)
            yield _filled(dict(zip(piece.schema.names, piece.columns)), DEALT)
            yield from own
            own.clear()
        yield from own

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, part = [np.zeros((4, 0), np.uint64)], None
        for batch in batches:
            whole = pc.is_null(batch["data"])
            yield batch.filter(whole).select(SUMS.names)
            batch = batch.filter(pc.invert(whole))
            for from_text, size, data in zip(*(batch[name].to_pylist() for name in ("from_text", "size", "data"))):
                if not from_text:  # these come first
                    pairs.append(_opened(data, size, 4))
                    continue
                if part is None:
                    part = _Part(np.concatenate(pairs, axis=1), shared.value[0])
                    pairs.clear()
                yield _filled(dict(zip(("row", "n_known", "log", "plain"), part.sums(*_opened(data, size, 3), unseen))), SUMS)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = model.counts.where(~model.often).mapInArrow(model_pairs, "part int, size long, data binary").withColumn("from_text", F.lit(False))
    dealt = rows.mapInArrow(texts, _ddl(DEALT)).withColumn("from_text", F.lit(True)).unionByName(known, allowMissingColumns=True)
    found = dealt.repartitionById(parts, "part").sortWithinPartitions("from_text").mapInArrow(looked_up, _ddl(SUMS))
    found = found.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *(F.sum(name).alias(name) for name in ("n_tokens", "n_known", "log", "plain")))
    return found.select("doc_id", "n_tokens", "n_known", (F.col("plain") - F.col("n_tokens") * total).alias("base_score"), F.col("log").alias("score"))


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log-probability of all documents by a model of four folds of five."""
    docs = read_table(spark, base, "documents")
    model = fit(docs.where(fold() != 1))
    return score(docs, model).select("doc_id", (fold() == 1).alias("held_out"), "n_tokens", "n_known",
                                     F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
