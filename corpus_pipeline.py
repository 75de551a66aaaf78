"""Documents made ready to train a language model, in five stages.

Each stage is a function of (spark, docs, sf_dir): it works on all that the
stage before kept.  ``run`` writes each stage's result as Parquet in the shared
folder and reads it again for the next, so a lost executor or driver costs one
stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm import decontamination, packing, simhash, substrings, toxicity
from sparkfold.session import scratch_path
from sparkfold.sources import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, doesn't reject."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with nearly equal fingerprints: that with the smallest id.

    Of rows with the same id and text one stays; rows without an id stay but for such repeats.
    """
    groups = simhash.near_duplicates(docs)
    others = groups.where("component_id < doc_id").select("doc_id").distinct()
    kept = docs.join(others, docs["doc_id"] == others["doc_id"], "left_anti")
    # texts are compared, and so shuffled, only where an id is missing or comes again
    again = groups.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    repeated = kept.join(again, "doc_id", "left_semi").unionByName(kept.where("doc_id is null")).dropDuplicates(["doc_id", "text"])
    return kept.where("doc_id is not null").join(again, "doc_id", "left_anti").unionByName(repeated).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that an earlier document has; those with nothing left go."""
    found = substrings.remove_repeats(docs).where("repeats.n_removed = 0 or repeats.n_removed < repeats.n_words")
    text = F.when(F.col("repeats.n_removed") > 0, F.col("repeats.kept_text")).otherwise(F.col("document.text"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return found.select(*(new.get(c, F.col("document").getField(c)).alias(c) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    index = decontamination.build_index(read_table(spark, sf_dir, "benchmark"))
    return docs.where(F.size(decontamination.passages_in(F.col("text"), index)) == 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their place in sequences of 2048 tokens."""
    return packing.packed_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents through all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
