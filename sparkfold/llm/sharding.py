"""Deal documents into shards that all have the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.ranks import SPREAD, hash_piece, ranked
from sparkfold.sources import read_table

def interleave(docs: DataFrame, shards: int = 8, seed: int = 0, id_col: str = "doc_id",
               source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Give every document a shard and a slot in it.

    Documents of a source are shuffled by a seeded hash and ranked; rank over
    the source's size is a document's place between 0 and 1.  All documents
    sorted by that place are cut into ``shards`` runs, so every shard holds each
    source in the corpus's proportion and shard sizes differ by one row at most.

    Returns id, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and
    ``slot`` (gapless from 0 in each shard).  A null text counts as empty and a
    null source as a source of its own; repeated rows each get a slot; an empty
    table gives no rows.  Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.when(F.col(source_col).isNull(), "").otherwise(F.concat(F.lit("="), F.col(source_col))).alias("_source"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("_draw"))
    rows = ranked(rows, ["_source"], hash_piece(F.col("_draw")), ["_draw", id_col, "text_crc32"], "_rank")
    # (rank + 1/2) / size, in whole numbers as far as the piece goes
    place = F.expr(f"((2 * _rank + 1) * {SPREAD // 2}) div _rank_of")
    rows = rows.withColumn("_place", (F.col("_rank") + 0.5) / F.col("_rank_of")).withColumn("_all", F.lit(0))
    rows = ranked(rows, ["_all"], place, ["_place", "_source", "_rank"], "_at")
    shard = F.expr(f"(_at * {shards}) div _at_of")
    start = F.expr(f"(((_at * {shards}) div _at_of) * _at_of + {shards - 1}) div {shards}")
    return rows.select(id_col, "size", "text_crc32", shard.cast("int").alias("shard"), (F.col("_at") - start).cast("long").alias("slot"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents in eight shards of equal row counts and equal source mixture."""
    dealt = interleave(read_table(spark, base, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
