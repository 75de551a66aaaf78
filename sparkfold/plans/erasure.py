"""Right to erasure: personal data of deleted accounts is taken out of the published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.plans.accounts import (CHANGES_CTE, account_history, history_paths, in_parts, open_table, read_history,
                                      replace_partitions, valid_changes)
from sparkfold.plans.payments import CLEAN_COLS, VALIDATED_CTE, clean_payments_frame, ingest_payments
from sparkfold.sources.warehouse import table_dir

#: What tells about the payer of a payment.
PERSONAL = ["account_id", "billing", "payload"]


def deleted_accounts(changes: DataFrame) -> DataFrame:
    """Accounts whose last change by change_id deletes them."""
    last = changes.groupBy("account_id").agg(F.max_by("op", "change_id").alias("op"))
    return last.where("op = 'D'").select("account_id")


def erase_payments(table: DataFrame, path: str, deleted: DataFrame) -> list:
    """Empty the PERSONAL columns of deleted accounts' payments in the table at ``path`` and mark these rows ``erased``.

    Only the dates that hold such a payment are written again; they are returned.
    """
    dates = [r[0] for r in table.join(deleted, "account_id", "left_semi").select("event_date").distinct().collect()]
    marked = table.join(deleted.withColumn("gone", F.lit(True)), "account_id", "left").withColumn("gone", F.coalesce("gone", F.lit(False)))
    kept = {c: F.when(~F.col("gone"), F.col(c)) for c in PERSONAL} | {"erased": F.col("erased") | F.col("gone")}
    replace_partitions(marked.select(*(kept.get(c, F.col(c)).alias(c) for c in table.columns)), path, "event_date", dates)
    return dates


def erase_history(spark: SparkSession, base: str, deleted: DataFrame) -> list:
    """Clear email and display_name of deleted accounts in the account history; return the parts that were written again."""
    closed_path, _ = history_paths(spark, base)  # a deleted account has no current version
    closed = open_table(spark, closed_path, in_parts(read_history(spark, base)).schema, "part")
    gone = closed.join(deleted, "account_id", "left_semi")
    parts = [r[0] for r in gone.where("email is not null or display_name is not null").select("part").distinct().collect()]
    marked = closed.join(deleted.withColumn("gone", F.lit(True)), "account_id", "left")
    clear = lambda c: F.when(F.col("gone").isNull(), F.col(c)).alias(c)
    replace_partitions(marked.select(*(clear(c) if c in ("email", "display_name") else c for c in closed.columns)), closed_path, "part", parts)
    return parts


def account_erasure(spark: SparkSession, base: str) -> DataFrame:
    """Strip personal data of deleted accounts from clean payments and account history; return all clean payments.

    Works on the published tables and publishes them first where there are none.
    Payments stay with their merchant, time, amount and codes, so no total
    changes.  A second run finds nothing to erase and writes nothing.  Loading
    the tables again from feeds that still hold the data brings it back, so this
    runs after each load.
    """
    path = table_dir(spark, base, "payments_clean")
    schema = clean_payments_frame(spark, base).withColumn("erased", F.lit(False)).schema
    read = lambda: open_table(spark, path, schema, "event_date").withColumn("erased", F.coalesce("erased", F.lit(False)))
    if read().isEmpty():
        ingest_payments(spark, base)
    if read_history(spark, base).isEmpty():
        account_history(spark, base)
    deleted = deleted_accounts(valid_changes(spark, base)).checkpoint()
    erase_payments(read(), path, deleted)
    erase_history(spark, base, deleted)
    return read().select(*CLEAN_COLS, "erased")


# Reference SQL (DuckDB dialect) stating what the query above returns.
ACCOUNT_ERASURE_SQL = "WITH " + VALIDATED_CTE + ", " + CHANGES_CTE + """,
gone AS (SELECT account_id FROM ch GROUP BY account_id HAVING arg_max(op, change_id) = 'D')
SELECT c.* REPLACE (CASE WHEN gone.account_id IS NULL THEN c.account_id END AS account_id, CASE WHEN gone.account_id IS NULL THEN billing END AS billing,
                    CASE WHEN gone.account_id IS NULL THEN payload END AS payload),
       gone.account_id IS NOT NULL AS erased
FROM clean c LEFT JOIN gone ON gone.account_id = c.account_id
"""
