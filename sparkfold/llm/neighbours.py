"""Nearest vectors by inner product, searched in learned partitions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold.llm.partitions import Router, balanced_parts, nearest_rows, train_router
from sparkfold.session import scratch_path
from sparkfold.sources import read_table

#: Vectors that the partitions are learned from, and further ones on which the search is tried.
SAMPLE, TRIALS = 8192, 256
#: Nearest vectors to which each one is linked in the graph, and the least vectors of it that make a partition.
LINKS, LEAST = 10, 64
#: Vectors that a task compares with queries at once.
BLOCK = 16384


def usable(rows: DataFrame) -> DataFrame:
    """(vec_id, vector, size, same) of the rows with an id and a vector that isn't empty or zero and has only finite numbers.

    ``same`` is equal for equal vectors, by 128 bits of hash.
    """
    v = F.col("embedding")
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = F.col("vec_id").isNotNull() & v.isNotNull() & ~odd & F.exists(v, lambda x: x != 0)
    # adding zero turns a negative zero into a plain one
    return rows.where(good).select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(v, lambda x: x + F.lit(0).cast("float")).alias("vector")).select(
        "vec_id", "vector", F.size("vector").alias("size"), F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b")).alias("same"))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).astype(np.float64).reshape(len(column), -1)


def learn_partitions(vectors: np.ndarray, parts: int) -> Router:
    """Cut the graph of nearest neighbours into equal parts and train a classifier to tell each vector's parts.

    It learns the shares of the parts among a vector's neighbours and itself.
    """
    near = nearest_rows(vectors, vectors, min(LINKS, len(vectors) - 1), itself=True)
    part = balanced_parts(near, parts)
    shares = np.zeros((len(vectors), parts))
    members = np.concatenate([near, np.arange(len(vectors))[:, None]], axis=1)
    np.add.at(shares, (np.arange(len(vectors))[:, None], part[members]), 1 / members.shape[1])
    return train_router(vectors, shares)


@dataclass
class PartitionIndex:
    """All different vectors with their partition, in a table, and how to search them.

    ``table``: cell, least (the smallest id), ids (the smallest ones with this
    vector), vector.  ``probes``: how many partitions a query is sent to.
    """

    table: DataFrame
    router: Router | None
    probes: int
    k: int


def _top(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` largest values of each row, of equal ones those on the left."""
    if scores.shape[1] > k:
        row, column = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, -k][:, None])
    else:
        row, column = (x.ravel() for x in np.indices(scores.shape))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.searchsorted(row, np.arange(len(scores)))
    keep = np.arange(len(row)) - first[row] < k
    return row[keep], column[keep]


def _probes(table: DataFrame, router: Router, queries: np.ndarray, k: int, recall: float, parts: int) -> int:
    """Least number of partitions that hold the share ``recall`` of the queries' true neighbours.

    These are found by comparing the queries, of which there are TRIALS at most, with all vectors.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch["vector"])
                scores = queries @ vectors.T
                row, column = _top(scores, k + 1)
                other = (queries[row] != vectors[column]).any(axis=1)  # not the query itself
                row, column = row[other], column[other]
                yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(scores[row, column]), batch["cell"].take(pa.array(column))], ["query", "score", "cell"])

    best = Window.partitionBy("query").orderBy(F.desc("score"))
    found = table.select("vector", "cell").mapInArrow(run, "query long, score double, cell int").withColumn("rank", F.row_number().over(best))
    found = found.where(F.col("rank") <= k).toArrow()
    order = np.argsort(-router.logits(queries), axis=1, kind="stable")
    place = np.argsort(order, axis=1)[found["query"].to_numpy(), found["cell"].to_numpy()]
    return int(np.sort(place)[int(np.ceil(recall * len(place))) - 1]) + 1 if len(place) else parts


def build_index(vectors: DataFrame, k: int, recall: float = 0.95, sample: int = SAMPLE) -> PartitionIndex:
    """Index ``vectors`` (as ``usable`` gives them, all of one size) for searches of the ``k`` nearest.

    The partitions are learned from about ``sample`` vectors; then every vector
    goes to the one that the classifier holds most likely.  Equal vectors are
    kept once, with the k + 1 smallest of their ids: no search can return more.
    How many partitions to search is settled by trials against all vectors.
    """
    spark = vectors.sparkSession
    n = vectors.count()
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "vec_id"), 2)
    share = min(1.0, (sample + TRIALS) / max(n, 1))
    drawn = vectors.where(draw <= F.lit(int(share * 2**62))).select("vector").toArrow()
    points = np.unique(_matrix(drawn["vector"].combine_chunks()), axis=0) if drawn.num_rows else np.zeros((0, 1))
    points = np.random.default_rng(1).permutation(points)
    trials, points = points[:min(TRIALS, len(points) // 4)], points[min(TRIALS, len(points) // 4):]
    parts = max(1, min(len(points) // LEAST, int(np.ceil(np.sqrt(n) / 4))))
    router = learn_partitions(points, parts) if parts > 1 else None
    held = spark.sparkContext.broadcast(router)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cell = held.value.logits(_matrix(batch["vector"])).argmax(axis=1) if held.value else np.zeros(batch.num_rows)
                yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), *batch.columns], ["cell", *batch.schema.names])

    smallest = Window.partitionBy("same").orderBy("vec_id")
    ids = vectors.select("same", "vec_id").distinct().withColumn("nth", F.row_number().over(smallest)).where(F.col("nth") <= k + 1)
    ids = ids.groupBy("same").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    once = vectors.groupBy("same").agg(F.first("vector").alias("vector")).join(ids, "same").select(F.col("ids")[0].alias("least"), "ids", "vector")
    path, kinds = scratch_path(spark, "vectors"), "cell int, least long, ids array<long>, vector array<float>"
    once.mapInArrow(run, kinds).write.parquet(path)
    table = spark.read.schema(kinds).parquet(path)
    return PartitionIndex(table, router, _probes(table, router, trials, k, recall, parts) if router else 1, k)


def _search(k: int):
    """Compares the queries of each block with its vectors, which come first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = None, []
        vectors, ids = None, None
        for batch in batches:
            keys = np.stack([np.asarray(batch[c]) for c in ("cell", "block", "query")], axis=1)
            edges = np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, [len(keys)]])
            for at, to in zip(edges[:-1], edges[1:]):
                if at == to:
                    continue
                part, here = batch.slice(at, to - at), tuple(keys[at][:2])
                if here != block:
                    block, held, vectors = here, [], None
                if not keys[at][2]:
                    held.append(part)
                    continue
                if not held:
                    continue
                if vectors is None:
                    vectors, ids = np.concatenate([_matrix(x["vector"]) for x in held]), pa.concat_arrays([x["ids"] for x in held])
                for low in range(0, part.num_rows, 256):
                    some = part.slice(low, 256)
                    scores = _matrix(some["vector"]) @ vectors.T
                    row, column = _top(scores, k + 1)
                    found = ids.take(pa.array(column))
                    size = np.asarray(found.value_lengths())
                    yield pa.RecordBatch.from_arrays(
                        [some["same"].take(pa.array(np.repeat(row, size))), found.flatten(), pa.array(np.repeat(scores[row, column], size))],
                        ["same", "vec_id", "score"])
    return run


def search(index: PartitionIndex, queries: DataFrame) -> DataFrame:
    """The index's ``k`` nearest vectors of each query (as ``usable`` gives them) but for the query's own id.

    Equal queries are searched once.  Each goes to the likeliest partitions; a
    partition is cut into blocks of about BLOCK vectors, and a task holds one
    block at a time while queries stream past.  Returns query_id, rank (from 1),
    vec_id and score, the inner product in double precision; equal scores go by vec_id.
    """
    k, probes = index.k, index.probes
    held = queries.sparkSession.sparkContext.broadcast(index.router)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.argsort(-held.value.logits(_matrix(batch["vector"])), axis=1, kind="stable")[:, :probes] if held.value and batch.num_rows else np.zeros((batch.num_rows, 1))
            cells = pa.ListArray.from_arrays(pa.array(np.arange(len(cells) + 1) * cells.shape[1], pa.int32()), pa.array(cells.ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, cells], [*batch.schema.names, "cells"])

    same = "same struct<a: long, b: long>"
    blocks = index.table.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))  # one row for each partition
    vectors = index.table.join(F.broadcast(blocks), "cell").select(
        "cell", F.pmod(F.hash("least"), "blocks").alias("block"), F.lit(0).alias("query"), "least", "ids", F.lit(None).cast("struct<a: long, b: long>").alias("same"), "vector")
    once = queries.groupBy("same").agg(F.first("vector").alias("vector")).mapInArrow(route, f"{same}, vector array<float>, cells array<int>")
    sent = once.select("same", "vector", F.explode("cells").alias("cell")).join(F.broadcast(blocks), "cell").select(
        "cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(1).alias("query"), F.lit(None).cast("long").alias("least"),
        F.lit(None).cast("array<long>").alias("ids"), "same", "vector")
    found = (vectors.unionByName(sent).repartition("cell", "block").sortWithinPartitions("cell", "block", "query", "least")
             .mapInArrow(_search(k), f"{same}, vec_id long, score double"))
    order = [F.desc("score"), F.asc("vec_id")]
    best = found.withColumn("nth", F.row_number().over(Window.partitionBy("same").orderBy(*order))).where(F.col("nth") <= k + 1).drop("nth")
    pairs = queries.select(F.col("vec_id").alias("query_id"), "same").distinct().join(best, "same").where("query_id <> vec_id")
    return pairs.withColumn("rank", F.row_number().over(Window.partitionBy("query_id", "same").orderBy(*order))).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(rows: DataFrame, wanted: Column, k: int, recall: float = 0.95, sample: int = SAMPLE) -> DataFrame:
    """The ``k`` nearest other vectors of each row for which ``wanted`` (of vec_id) is true.

    ``rows`` has vec_id and embedding.  Rows take no part if either is null, or
    if the vector is empty, zero or has null or non-finite numbers.  Only vectors
    of the same size are compared; each size has an index of its own.  Repeated
    rows count once; a vec_id with several vectors is searched for each of them.
    """
    vectors = usable(rows)
    out = None
    for (size,) in vectors.select("size").distinct().collect():
        some = vectors.where(F.col("size") == size)
        found = search(build_index(some, k, recall, sample), some.where(wanted))
        out = found if out is None else out.unionByName(found)
    return out if out is not None else rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(read_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0, 20)
