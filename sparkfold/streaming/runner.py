"""Running Structured Streaming jobs to completion with durable results.

Sources are the table files read as file streams.  Every micro-batch writes its
rows into a folder named after its batch id, and replaces that folder if the
batch is replayed after a failure, so a restart neither loses nor repeats rows.
Readers take all batches, or the latest version of each key.

Checkpoints and results live under the shared checkpoint folder, so a restarted
query resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from sparkfold.sources.tables import SCHEMAS
from sparkfold.sources.warehouse import open_table, table_dir

#: How much of a feed one micro-batch takes.
BATCH_LIMIT = {"maxBytesPerTrigger": 64 << 30}


def read_stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` under ``base`` as a file stream with its declared schema.

    The table may be one file or a folder that grows by files.  The braces make
    the path a pattern, which the file source accepts for both.  A pattern may
    match nothing, so the table is opened as it stands first: a missing one is
    an error.
    """
    spark.read.schema(SCHEMAS[name]).parquet(f"{base}/{name}.parquet")
    return spark.readStream.schema(SCHEMAS[name]).options(**BATCH_LIMIT).parquet(f"{base}/{{{name}.parquet}}")


def job_paths(spark: SparkSession, base: str, job: str) -> tuple[str, str]:
    """(output folder, checkpoint folder) of streaming job ``job`` on input ``base``."""
    root = table_dir(spark, base, f"stream-{job}")
    return f"{root}/out", f"{root}/checkpoint"


def run_batches(df: DataFrame, out: str, checkpoint: str, mode: str = "update",
                transform: Callable[[DataFrame, int], DataFrame] = lambda batch, _: batch) -> None:
    """Run a stream over all available input; each micro-batch's rows land under its batch id.

    ``transform(batch, batch_id)`` is an ordinary batch plan over one micro-batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch, batch_id).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    (df.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def read_log(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """All rows that :func:`run_batches` wrote, with ``batch``; none if the feed had no file yet."""
    return open_table(spark, out, f"{schema}, batch int", "batch")


def latest_by_key(spark: SparkSession, out: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Current table from a change log: the row of the highest batch id per key."""
    log = read_log(spark, out, schema)
    values = [c for c in log.columns if c not in (*keys, "batch")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def landed_rows(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """All rows that :func:`run_pairs` has taken from its stream; none if the feed had no file yet."""
    return open_table(spark, f"{out}-landed", StructType([*schema.fields, StructField("batch", IntegerType())]), ["batch", "day"])


def run_pairs(rows: DataFrame, out: str, checkpoint: str, days: int,
              pairs: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Join the rows of a stream with one another, whatever order they arrive in.

    ``rows`` has a date column ``day``, and rows that belong together are at most
    ``days`` days apart.  Each micro-batch lands its rows by day, then pairs them
    among themselves and with earlier batches' rows of nearby days.  So no row
    is ever too late, and what a batch reads is bounded by event time.
    ``pairs(left, right)`` picks the left side from one frame and the right side
    from the other.
    """
    landed = f"{out}-landed"
    schema = rows.sparkSession.createDataFrame([], rows.schema).withColumn("batch", F.lit(0)).schema

    def join(batch: DataFrame, batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        batch.write.mode("overwrite").partitionBy("day").parquet(f"{landed}/batch={batch_id}")
        log = spark.read.schema(schema).parquet(landed)
        new = log.where(F.col("batch") == batch_id)
        touched = [r.day for r in new.select("day").distinct().collect()]  # one small row per day
        near = {d + timedelta(n) for d in touched for n in range(-days, days + 1)}
        old = log.where((F.col("batch") < batch_id) & F.col("day").isin(sorted(near)))
        return pairs(new, new.union(old)).union(pairs(old, new))

    run_batches(rows, out, checkpoint, "append", join)
