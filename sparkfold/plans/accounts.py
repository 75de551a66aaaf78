"""Payer and merchant master data: change-data capture, history, matching keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sparkfold.sources.tables import read_table
from sparkfold.sources.warehouse import open_table, replace_partitions, row_digest, table_dir, update_table

VALUE_COLS = ["email", "display_name", "country", "risk_tier"]
HISTORY_DDL = ("account_id bigint, version int, email string, display_name string, country string, risk_tier string, "
               "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean")
#: Parts of the account tables; a change of one account writes one part again.
PARTS = 32
ACCOUNT_COLS = ["account_id", *VALUE_COLS, "created_at", "updated_at"]


def valid_changes(spark: SparkSession, base: str) -> DataFrame:
    """The change feed with redeliveries removed (by change_id) and unknown ops dropped."""
    ch = read_table(spark, base, "account_changes")
    return ch.dropDuplicates(["change_id"]).where(F.col("op").isin("I", "U", "D"))


def merge_changes(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change feed to an account table: latest change per account wins.

    D removes the account; I and U upsert its values.  Per account only two
    facts are needed (the deciding change and the first change's time), so
    the feed is reduced by one aggregation before meeting the table.
    """
    last = F.max_by(F.struct("op", "changed_at", *VALUE_COLS), F.col("change_id"))
    per = changes.groupBy("account_id").agg(
        last.alias("_c"), F.min_by("changed_at", F.col("change_id")).alias("_first_at"))
    j = accounts.join(per, on="account_id", how="full")
    changed = F.col("_c").isNotNull()
    out = j.where(~changed | (F.col("_c.op") != "D")).select(
        "account_id",
        *[F.when(changed, F.col(f"_c.{c}")).otherwise(F.col(c)).alias(c) for c in VALUE_COLS],
        F.coalesce("created_at", "_first_at").alias("created_at"),
        F.when(changed, F.col("_c.changed_at")).otherwise(F.col("updated_at")).alias(
            "updated_at"),
    )
    return out


def in_parts(rows: DataFrame) -> DataFrame:
    """``rows`` with the part of the account tables that each account_id belongs to."""
    return rows.withColumn("part", F.pmod(F.hash("account_id"), F.lit(PARTS)))


def account_merge(spark: SparkSession, base: str) -> DataFrame:
    """Current account table after applying the change feed to the snapshot.

    The table is changed in place: only the parts that hold an account with new
    changes are written again, so the same feed applied again writes nothing.
    Late and repeated changes are settled by change_id.
    """
    merged = in_parts(merge_changes(read_table(spark, base, "accounts"), valid_changes(spark, base)))
    path = table_dir(spark, base, "accounts_current")
    update_table(merged, path, "part")
    return spark.read.schema(merged.schema).parquet(path).select(*ACCOUNT_COLS)


def history_frame(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Type-2 versions of accounts from a snapshot and a change feed."""
    snap = accounts.select("account_id", *VALUE_COLS, F.col("updated_at").alias("valid_from"),
                           F.lit(-(2**63) + 1).alias("_seq"), F.lit("S").alias("_op"))
    ch = changes.select("account_id", *VALUE_COLS, F.col("changed_at").alias("valid_from"),
                        F.col("change_id").alias("_seq"), F.col("op").alias("_op"))
    rows = snap.unionByName(ch)
    w = Window.partitionBy("account_id").orderBy("_seq")
    with_to = rows.withColumn("valid_to", F.lead("valid_from").over(w))
    versions = with_to.where(F.col("_op") != "D")
    return versions.select(
        "account_id", F.row_number().over(w).alias("version"), *VALUE_COLS, "valid_from",
        "valid_to", F.col("valid_to").isNull().alias("is_current"))


def history_paths(spark: SparkSession, base: str) -> tuple[str, str]:
    """Tables of closed and of current versions."""
    return table_dir(spark, base, "account_versions_closed"), table_dir(spark, base, "account_versions_current")


def publish_history(versions: DataFrame, closed_path: str, current_path: str) -> None:
    """Bring the tables of closed and current versions up to date with ``versions``.

    New closed versions are appended.  Written ones stay as they are, unless a
    change that came late falls between them: then their part is written again.
    Of the current versions only parts that differ are.
    """
    spark = versions.sparkSession
    rows = in_parts(versions)
    closed = rows.where("not is_current")
    key = ["part", "account_id", "version"]
    digests = lambda df, name: df.select(*key, row_digest(rows.columns).alias(name))
    written = open_table(spark, closed_path, rows.schema, "part")
    stale = digests(written, "old").join(digests(closed, "new"), key, "left").where("new is null or old <> new")
    stale = [r.part for r in stale.select("part").distinct().collect()]
    replace_partitions(closed, closed_path, "part", stale)
    fresh = closed.where(~F.col("part").isin(stale)).join(written.select(key), key, "left_anti")
    fresh.repartition("part").write.mode("append").partitionBy("part").parquet(closed_path)
    update_table(rows.where("is_current"), current_path, "part")


def read_history(spark: SparkSession, base: str) -> DataFrame:
    """All versions in the tables that :func:`account_history` keeps; none if it hasn't run yet."""
    parts = [open_table(spark, path, f"{HISTORY_DDL}, part int", "part") for path in history_paths(spark, base)]
    return parts[0].unionByName(parts[1])


def account_history(spark: SparkSession, base: str) -> DataFrame:
    """Keep and return the type-2 account history (one row per version)."""
    publish_history(history_frame(read_table(spark, base, "accounts"), valid_changes(spark, base)), *history_paths(spark, base))
    return read_history(spark, base).drop("part")


def duplicate_email_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Contact emails (trimmed, lower-cased) held by two or more accounts."""
    a = read_table(spark, base, "accounts").select("account_id", "email")
    key = F.lower(F.trim(F.col("email"), F.lit(" \t\n\r")))
    keyed = a.select(key.alias("email_key"), "account_id").where(
        F.col("email_key").isNotNull() & (F.col("email_key") != ""))
    g = keyed.groupBy("email_key").agg(F.count(F.lit(1)).alias("n_accounts"),
                                       F.sort_array(F.collect_list("account_id")).alias(
                                           "account_ids"))
    return g.where(F.col("n_accounts") >= 2)


@F.pandas_udf(StringType())
def name_key(names: pd.Series) -> pd.Series:
    """NFC, Unicode lower case, runs of white space to one space, trimmed."""
    def one(s):
        if s is None:
            return None
        return " ".join(unicodedata.normalize("NFC", s).lower().split())
    return names.map(one)


def merchant_name_keys(spark: SparkSession, base: str) -> DataFrame:
    """Comparison key of each merchant's name and how many merchants share it."""
    m = read_table(spark, base, "merchants").select("merchant_id", "name")
    keyed = m.select("merchant_id", name_key("name").alias("name_key"))
    counts = keyed.groupBy("name_key").agg(F.count(F.lit(1)).alias("n_same_key"))
    return keyed.join(counts, on="name_key").select(
        "merchant_id", "name_key", F.char_length("name_key").alias("n_chars"), "n_same_key")


# Reference SQL (DuckDB dialect) stating what each query above returns; the
# tests run it over the same tables and compare.

CHANGES_CTE = """
ch AS (SELECT * FROM account_changes WHERE op IN ('I', 'U', 'D')
       QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY changed_at) = 1)
"""

ACCOUNT_MERGE_SQL = "WITH " + CHANGES_CTE + """,
last AS (SELECT * FROM ch
         QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY change_id DESC) = 1),
firstc AS (SELECT account_id, arg_min(changed_at, change_id) AS first_at FROM ch
           GROUP BY account_id)
SELECT coalesce(a.account_id, l.account_id) AS account_id,
       CASE WHEN l.account_id IS NOT NULL THEN l.email ELSE a.email END AS email,
       CASE WHEN l.account_id IS NOT NULL THEN l.display_name ELSE a.display_name END
         AS display_name,
       CASE WHEN l.account_id IS NOT NULL THEN l.country ELSE a.country END AS country,
       CASE WHEN l.account_id IS NOT NULL THEN l.risk_tier ELSE a.risk_tier END AS risk_tier,
       coalesce(a.created_at, f.first_at) AS created_at,
       CASE WHEN l.account_id IS NOT NULL THEN l.changed_at ELSE a.updated_at END AS updated_at
FROM accounts a FULL JOIN last l ON a.account_id = l.account_id
LEFT JOIN firstc f ON f.account_id = coalesce(a.account_id, l.account_id)
WHERE l.op IS DISTINCT FROM 'D'
"""

ACCOUNT_HISTORY_SQL = "WITH " + CHANGES_CTE + """,
v AS (SELECT account_id, 0 AS src, NULL::BIGINT AS cid, email, display_name, country,
             risk_tier, updated_at AS valid_from FROM accounts
      UNION ALL
      SELECT account_id, 1, change_id, email, display_name, country, risk_tier, changed_at
      FROM ch WHERE op IN ('I', 'U'))
SELECT *, valid_to IS NULL AS is_current
FROM (SELECT account_id,
             CAST(row_number() OVER (PARTITION BY account_id ORDER BY src, cid) AS INTEGER)
               AS version,
             email, display_name, country, risk_tier, valid_from,
             (SELECT arg_min(c2.changed_at, c2.change_id) FROM ch c2
              WHERE c2.account_id = v.account_id AND (v.cid IS NULL OR c2.change_id > v.cid))
               AS valid_to
      FROM v)
"""

DUPLICATE_EMAIL_ACCOUNTS_SQL = """
WITH k AS (SELECT account_id,
                  lower(trim(email, ' ' || chr(9) || chr(10) || chr(13))) AS email_key
           FROM accounts)
SELECT email_key, count(*) AS n_accounts, list_sort(list(account_id)) AS account_ids
FROM k WHERE email_key IS NOT NULL AND email_key <> ''
GROUP BY email_key HAVING count(*) >= 2
"""

MERCHANT_NAME_KEYS_SQL = """
WITH k AS (SELECT merchant_id,
                  trim(regexp_replace(lower(nfc_normalize(name)), '[\\s\\p{Z}]+', ' ', 'g'))
                    AS name_key
           FROM merchants)
SELECT merchant_id, name_key, CAST(length(name_key) AS INTEGER) AS n_chars,
       count(*) OVER (PARTITION BY name_key) AS n_same_key
FROM k
"""
