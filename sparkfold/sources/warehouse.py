"""Where published tables live.

Output tables (clean payments, quarantine, settlements, history, ...) are
written under the cluster's shared checkpoint folder, in a folder derived from
the input folder, so rerunning a job on the same input replaces its own
output and jobs on different inputs never collide.
"""

from __future__ import annotations

import hashlib

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkfold.session import shared_dir


def table_dir(spark: SparkSession, base: str, name: str) -> str:
    """Folder of published table ``name`` derived from input folder ``base`` as it is given.

    ``base`` may be on any storage; it is never resolved against a local folder.
    """
    tag = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/sparkfold-tables/{tag}/{name}"


def open_table(spark: SparkSession, path: str, schema: StructType | str, partition: str | list[str] | None = None) -> DataFrame:
    """The table at ``path``, which is created without rows if there is none yet."""
    none = spark.createDataFrame([], schema)
    writer = none.write.mode("ignore")
    (writer.partitionBy(partition) if partition else writer).parquet(path)
    return spark.read.schema(none.schema).parquet(path)


def write_date_partitioned(df: DataFrame, path: str, date_col: str, key_col: str,
                           mode: str = "overwrite", dynamic: bool = False) -> None:
    """Write ``df`` partitioned by ``date_col`` without one task per date.

    Range partitioning on (date, key) samples the data and cuts it into
    balanced, contiguous slices: a busy date is split over several tasks, each
    task writes to one or two date folders, and the number of files stays
    close to the number of shuffle partitions.  Hash-repartitioning on the
    date alone would put a whole date into a single task.  With ``dynamic``
    an overwrite replaces only the date folders present in ``df``; without it,
    the whole table, whatever the session's setting.
    """
    writer = df.repartitionByRange(F.col(date_col), F.col(key_col)).write.mode(mode)
    writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    writer.partitionBy(date_col).parquet(path)


def row_digest(columns: Sequence[str]) -> Column:
    """A 64-bit hash of a row that also tells nulls apart."""
    return F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))


def replace_partitions(rows: DataFrame, path: str, partition: str, values: Sequence) -> None:
    """Replace the partitions ``values`` of the table at ``path`` by those of ``rows``, and leave all others alone.

    ``rows`` may be read from the same table: they are put in the shared folder
    first.  A partition without rows is left empty.
    """
    shared_dir(rows.sparkSession)
    if not len(values):
        return
    new = rows.where(F.col(partition).isin(list(values))).checkpoint()
    new.repartition(F.col(partition), F.pmod(row_digest(new.columns), F.lit(4))).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)
    filled = {r[0] for r in new.select(partition).distinct().collect()}
    for value in values:
        if value not in filled:
            new.drop(partition).limit(0).write.mode("overwrite").parquet(f"{path}/{partition}={value}")


def update_table(rows: DataFrame, path: str, partition: str) -> list:
    """Make the table at ``path`` hold exactly ``rows`` by rewriting only the partitions that differ; return these.

    Partitions are compared by their number of rows and the sum of the rows'
    hashes.  ``rows`` is computed twice, so it must not depend on chance.
    """
    digest = lambda df, n: df.groupBy(partition).agg(F.struct(F.count("*"), F.sum(row_digest(rows.columns).cast("decimal(38,0)"))).alias(n))
    table = open_table(rows.sparkSession, path, rows.schema, partition).select(rows.columns)
    changed = digest(rows, "new").join(digest(table, "old"), partition, "full").where(~F.col("new").eqNullSafe(F.col("old")))
    values = [r[0] for r in changed.select(partition).collect()]  # one value for each partition
    replace_partitions(rows, path, partition, values)
    return values
