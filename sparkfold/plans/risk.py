"""Features for fraud scoring: what was known about a payment's payer and merchant just before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold.functions.time import epoch_micros, time_bucket
from sparkfold.operators.joins import asof_join
from sparkfold.plans.accounts import CHANGES_CTE, valid_changes
from sparkfold.plans.payments import VALIDATED_CTE, clean_payments_frame, merchant_lines, with_rate_at
from sparkfold.session import shared_dir
from sparkfold.sources.tables import read_table

HOUR = 3600
WEEK = 7 * 24 * HOUR


def payer_history(payments: DataFrame) -> DataFrame:
    """Per payment of a known account: its other payments of the day and week before, and whether the merchant is new to it.

    An account's payments are cut into weeks, and each is copied into the next
    week, where it can still count.  So a busy account is spread over tasks.
    """
    known = payments.where("account_id is not null").withColumn("us", epoch_micros("event_time")).withColumn("week", time_bucket("event_time", WEEK))
    rows = known.withColumn("own", F.lit(True)).unionByName(known.withColumn("week", F.col("week") + 1).withColumn("own", F.lit(False)))
    by_time = Window.partitionBy("account_id", "week").orderBy("us")
    before = lambda seconds: by_time.rangeBetween(-seconds * 1_000_000, -1)
    recent = rows.withColumn("account_payments_24h", F.count("*").over(before(24 * HOUR))).withColumn(
        "account_usd_7d", F.coalesce(F.sum("usd").over(before(WEEK)), F.lit(0.0))).where("own")
    first = known.groupBy("account_id", "merchant_id").agg(F.min("event_time").alias("first_at"))
    return recent.join(first, ["account_id", "merchant_id"]).select(
        "payment_id", "account_payments_24h", "account_usd_7d", (F.col("first_at") >= F.col("event_time")).alias("new_merchant"))


def tier_at_payment(payments: DataFrame, accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """(payment_id, risk_tier) as the account table stood at each payment, with all changes up to then applied.

    The change with the largest change_id decides, even if a smaller one carries a later time.
    """
    upto = Window.partitionBy("account_id").orderBy("changed_at", "change_id")
    state = changes.select("account_id", "changed_at", "change_id", F.max(F.struct("change_id", "op", "risk_tier")).over(upto).alias("state"))
    known = payments.where("account_id is not null").select("payment_id", "account_id", "event_time")
    found = asof_join(known, state, ["account_id"], "event_time", "changed_at", F.col("state"), [F.col("change_id")], "change", WEEK)
    tier = F.when(F.col("change").isNull(), F.col("risk_tier")).when(F.col("change.op") != "D", F.col("change.risk_tier"))
    return found.join(accounts.select("account_id", "risk_tier"), "account_id", "left").select("payment_id", tier.alias("risk_tier"))


def merchant_record(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """(payment_id, merchant_captures, merchant_chargebacks): the merchant's lines settled before each payment.

    Payments and lines of a merchant are put in one order by time and counted up
    within each hour; the sums of the hours before are added.  So no task gets a
    busy merchant whole.
    """
    one = lambda kind: F.when(F.col("kind") == kind, 1).otherwise(0)
    counted = lines.where(F.col("kind").isin("capture", "chargeback")).select(
        "merchant_id", F.col("settled_at").alias("at"), F.lit(None).cast("bigint").alias("payment_id"), one("capture").alias("captures"), one("chargeback").alias("chargebacks"))
    asked = payments.select("merchant_id", F.col("event_time").alias("at"), "payment_id", F.lit(0).alias("captures"), F.lit(0).alias("chargebacks"))
    rows = asked.unionByName(counted).withColumn("hour", time_bucket("at", HOUR)).checkpoint()
    earlier = Window.partitionBy("merchant_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("merchant_id", "hour").agg(F.sum("captures").alias("c"), F.sum("chargebacks").alias("b")).select(
        "merchant_id", "hour", *(F.coalesce(F.sum(x).over(earlier), F.lit(0)).alias(x) for x in "cb"))
    # a payment comes before lines of the same moment
    within = Window.partitionBy("merchant_id", "hour").orderBy("at", F.col("payment_id").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = rows.select("merchant_id", "hour", "payment_id", *(F.sum(x).over(within).alias(x) for x in ("captures", "chargebacks"))).where("payment_id is not null")
    return sums.join(hours, ["merchant_id", "hour"]).select(
        "payment_id", (F.col("captures") + F.col("c")).alias("merchant_captures"), (F.col("chargebacks") + F.col("b")).alias("merchant_chargebacks"))


def payment_risk_features(spark: SparkSession, base: str) -> DataFrame:
    """For every clean payment, its payer's and merchant's history as it stood just before it, in event time."""
    shared_dir(spark)
    clean = clean_payments_frame(spark, base, columns=["account_id", "merchant_id"])
    payments = with_rate_at(spark, base, clean, "currency", "event_time").select(
        "payment_id", "account_id", "merchant_id", "event_time", (F.col("amount_minor") / F.lit(100.0) * F.col("usd_rate")).alias("usd")).checkpoint()
    tiers = tier_at_payment(payments, read_table(spark, base, "accounts"), valid_changes(spark, base))
    return (merchant_record(payments, merchant_lines(spark, base)).join(payer_history(payments), "payment_id", "left").join(tiers, "payment_id", "left")
            .select("payment_id", "account_payments_24h", "account_usd_7d", "new_merchant", "risk_tier", "merchant_captures", "merchant_chargebacks"))


# Reference SQL (DuckDB dialect) stating what the query above returns.
PAYMENT_RISK_FEATURES_SQL = "WITH " + VALIDATED_CTE + ", " + CHANGES_CTE + """,
pm AS (SELECT payment_id, arg_min(merchant_id, received_at) AS merchant_id FROM payments GROUP BY payment_id),
p AS (SELECT c.payment_id, c.account_id, c.merchant_id, c.event_time AS t, u.amount_usd AS usd FROM clean c JOIN usd u USING (payment_id)),
payer AS (SELECT p.payment_id, count(*) FILTER (WHERE o.t >= p.t - INTERVAL 24 HOUR) AS n_day,
                 coalesce(sum(o.usd) FILTER (WHERE o.t >= p.t - INTERVAL 7 DAY), 0) AS usd_week, bool_or(o.merchant_id = p.merchant_id) AS seen
          FROM p JOIN p o ON o.account_id = p.account_id AND o.t < p.t GROUP BY p.payment_id),
tier AS (SELECT p.payment_id, arg_max(struct_pack(op := ch.op, tier := ch.risk_tier), ch.change_id) AS last
         FROM p JOIN ch ON ch.account_id = p.account_id AND ch.changed_at <= p.t GROUP BY p.payment_id),
record AS (SELECT p.payment_id, count(*) FILTER (WHERE l.kind = 'capture') AS captures, count(*) FILTER (WHERE l.kind = 'chargeback') AS chargebacks
           FROM p JOIN pm ON pm.merchant_id = p.merchant_id JOIN lines l ON l.payment_id = pm.payment_id AND l.settled_at < p.t GROUP BY p.payment_id)
SELECT p.payment_id, CASE WHEN p.account_id IS NOT NULL THEN coalesce(n_day, 0) END AS account_payments_24h,
       CASE WHEN p.account_id IS NOT NULL THEN coalesce(usd_week, 0) END AS account_usd_7d,
       CASE WHEN p.account_id IS NOT NULL THEN NOT coalesce(seen, false) END AS new_merchant,
       CASE WHEN last IS NULL THEN a.risk_tier WHEN last.op <> 'D' THEN last.tier END AS risk_tier,
       coalesce(captures, 0) AS merchant_captures, coalesce(chargebacks, 0) AS merchant_chargebacks
FROM p LEFT JOIN payer USING (payment_id) LEFT JOIN tier USING (payment_id) LEFT JOIN record USING (payment_id)
LEFT JOIN accounts a ON a.account_id = p.account_id
"""
