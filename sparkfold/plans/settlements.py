"""What settlement lines mean for merchants and for the gateway: payouts, refunds, fees, exposure, file audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold.functions.time import epoch_micros
from sparkfold.operators.ranks import exact_quantiles
from sparkfold.plans.payments import (SETTLEMENT_KINDS, VALIDATED_CTE, clean_payments_frame, first_merchants, fx_daily_close,
                                      merchant_lines, payment_fees_frame)
from sparkfold.session import shared_dir
from sparkfold.sources.tables import read_table
from sparkfold.sources.warehouse import open_table, table_dir, write_date_partitioned

WEEK = ["merchant_id", "currency", "week_start"]
ORDER_DDL = "merchant_id bigint, currency string, week_start date, amount_minor bigint"
DAY = 24 * 60 * 60 * 1_000_000


def _sum_of(kind: str, amount: str = "amount_minor") -> Column:
    return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(amount))), F.lit(0).cast("bigint"))


def first_captures(spark: SparkSession, base: str) -> DataFrame:
    """(payment_id, captured_at): when each captured payment was captured first.  Repeated lines change nothing."""
    lines = read_table(spark, base, "settlements").where(F.col("kind") == "capture")
    return lines.groupBy("payment_id").agg(F.min("settled_at").alias("captured_at"))


# ---------------------------------------------------------------- payouts

def weekly_balances(lines: DataFrame) -> DataFrame:
    """What each merchant is paid per currency and week, from lines with merchant_id, currency, settle_date, kind, amount_minor.

    A merchant is paid its balance when that is above zero; what it owes is
    carried on.  So all that it has been paid up to a week is the largest sum of
    its money up to then, or up to any week before, and never less than zero.
    That makes each week's payout a difference of running maxima, with no loop
    over weeks.  Lines are summed per week first, so a busy merchant has no more
    rows in a window than there are weeks.
    """
    weeks = lines.where(F.col("kind").isin(*SETTLEMENT_KINDS)).groupBy(
        "merchant_id", "currency", F.date_trunc("week", "settle_date").cast("date").alias("week_start")).agg(
        _sum_of("capture").alias("captured_minor"), _sum_of("refund").alias("refunded_minor"), _sum_of("chargeback").alias("chargeback_minor"))
    upto = Window.partitionBy("merchant_id", "currency").orderBy("week_start")
    money = weeks.withColumn("total", F.sum(F.expr("captured_minor - refunded_minor - chargeback_minor")).over(upto))
    money = money.withColumn("paid", F.greatest(F.lit(0), F.max("total").over(upto)))
    before = lambda c: F.lag(c, 1, 0).over(upto)
    return money.select(*WEEK, (before("total") - before("paid")).alias("opening_minor"), "captured_minor", "refunded_minor", "chargeback_minor",
                        (F.col("paid") - before("paid")).alias("payout_minor"), (F.col("total") - F.col("paid")).alias("closing_minor"))


def payout_orders(spark: SparkSession, base: str) -> DataFrame:
    """All orders to pay merchants that :func:`merchant_payouts` has given, oldest runs included."""
    return open_table(spark, table_dir(spark, base, "payout_orders"), ORDER_DDL)


def merchant_payouts(spark: SparkSession, base: str) -> DataFrame:
    """Weekly payout run: balances of all weeks, and orders for what hasn't been paid yet.

    The table of balances is replaced.  Orders are only ever added: for each
    merchant, currency and week the payout less all earlier orders for it.  So a
    run on the same input orders nothing, and a late line leads to one order for
    the difference, negative if too much was paid.
    """
    path = table_dir(spark, base, "merchant_payouts")
    balances = weekly_balances(merchant_lines(spark, base))
    write_date_partitioned(balances, path, "week_start", "merchant_id")
    table = spark.read.schema(balances.schema).parquet(path).select(balances.columns)
    ordered = payout_orders(spark, base).groupBy(*WEEK).agg(F.sum("amount_minor").alias("ordered"))
    due = table.select(*WEEK, "payout_minor").join(ordered, WEEK, "full").select(
        *WEEK, (F.coalesce("payout_minor", F.lit(0)) - F.coalesce("ordered", F.lit(0))).alias("amount_minor"))
    due.where("amount_minor <> 0").write.mode("append").parquet(table_dir(spark, base, "payout_orders"))
    return table


# ---------------------------------------------------------------- refunds

def refund_latency(spark: SparkSession, base: str) -> DataFrame:
    """How fast each merchant's captured payments are refunded: exact median and p90, and the share within 30 days."""
    shared_dir(spark)
    lines = read_table(spark, base, "settlements").where(F.col("kind").isin("capture", "refund")).select("payment_id", "kind", "settled_at")
    captured = F.min(F.when(F.col("kind") == "capture", F.col("settled_at"))).over(Window.partitionBy("payment_id"))
    lines = lines.withColumn("captured_at", captured).where("captured_at is not null")
    refunded = F.min(F.expr("if(kind = 'refund' and settled_at >= captured_at, settled_at, null)"))
    per_payment = lines.groupBy("payment_id").agg(F.first("captured_at").alias("captured_at"), refunded.alias("refunded_at"))
    delays = per_payment.join(first_merchants(spark, base), "payment_id").select(
        "merchant_id", (epoch_micros("refunded_at") - epoch_micros("captured_at")).alias("delay")).checkpoint()
    counts = delays.groupBy("merchant_id").agg(F.count("*").alias("n_captured"), F.count("delay").alias("n_refunded"),
                                               (F.count_if(F.col("delay") <= 30 * DAY) / F.count("*")).alias("refunded_30d_share"))
    found = exact_quantiles(delays, ["merchant_id"], "delay", [0.5, 0.9]).select("merchant_id", "quantiles")
    second = lambda i: F.col("quantiles")[i] / F.lit(1e6)
    return counts.join(found, "merchant_id", "left").select(
        "merchant_id", "n_captured", "n_refunded", second(0).alias("median_s"), second(1).alias("p90_s"), "refunded_30d_share")


# ---------------------------------------------------------------- exposure

def fx_exposure(spark: SparkSession, base: str) -> DataFrame:
    """US-dollar value per currency and day of approved payments that aren't captured yet, at the day's closing rate.

    Each payment is added on the day it is authorised and taken off on the day
    of its first capture; the running sums over days are what is open.  So a
    payment makes two entries, however long it stays open.
    """
    approved = clean_payments_frame(spark, base, columns=[]).where(F.col("status") == "approved").select(
        "payment_id", "currency", "amount_minor", F.col("event_date").alias("opened"))
    open_ = approved.join(first_captures(spark, base), "payment_id", "left").withColumn("closed", F.to_date("captured_at")).where(
        "closed is null or closed > opened")
    entry = lambda sign, day: F.struct(F.col(day).alias("day"), F.lit(sign).alias("n"), (F.col("amount_minor") * sign).alias("minor"))
    entries = open_.select("currency", F.inline(F.array(entry(1, "opened"), entry(-1, "closed")))).where("day is not null")
    entries = entries.groupBy("currency", "day").agg(F.sum("n").alias("n"), F.sum("minor").alias("minor"))
    rates = fx_daily_close(spark, base).select("currency", F.col("quote_date").alias("day"), "close_rate")
    upto = Window.partitionBy("currency").orderBy("day")  # one row for each day
    days = entries.join(rates, ["currency", "day"], "full").select(
        "currency", F.col("day").alias("exposure_date"), F.sum("n").over(upto).alias("n_open"), F.sum("minor").over(upto).alias("open_minor"), "close_rate")
    return days.where("close_rate is not null and n_open > 0").withColumn("exposure_usd", F.col("open_minor") / F.lit(100.0) * F.col("close_rate"))


# ---------------------------------------------------------------- fees

def merchant_fee_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Gateway fees per merchant and day, each earned once, when its payment is first captured."""
    earned = payment_fees_frame(spark, base).join(first_captures(spark, base), "payment_id")
    return earned.groupBy("merchant_id", F.to_date("captured_at").alias("fee_date")).agg(
        F.count("*").alias("n_payments"), F.count_if(F.col("fee_usd").isNull()).alias("n_unpriced"), F.coalesce(F.sum("fee_usd"), F.lit(0.0)).alias("fee_usd"))


# ---------------------------------------------------------------- batch files

def settlement_batch_audit(spark: SparkSession, base: str) -> DataFrame:
    """Lines, repeats, unknown payments and money of each batch file and currency, as the files were delivered."""
    lines = read_table(spark, base, "settlements").groupBy("batch_file", "currency", "settlement_id").agg(
        F.count("*").alias("n"), F.first(F.struct("payment_id", "kind", "amount_minor")).alias("line")).select("batch_file", "currency", "n", "line.*")
    known = read_table(spark, base, "payments").select("payment_id").distinct().withColumn("known", F.lit(True))
    return lines.join(known, "payment_id", "left").groupBy("batch_file", "currency").agg(
        F.sum("n").alias("n_lines"), (F.sum("n") - F.count("*")).alias("n_repeated"), F.count_if(F.col("known").isNull()).alias("n_unknown"),
        _sum_of("capture").alias("captured_minor"), _sum_of("refund").alias("refunded_minor"), _sum_of("chargeback").alias("chargeback_minor"))


# Reference SQL (DuckDB dialect) stating what each query above returns; the
# tests run it over the same tables and compare.

_MERCHANT_CTE = """,
pm AS (SELECT payment_id, arg_min(merchant_id, received_at) AS merchant_id FROM payments GROUP BY payment_id),
captured AS (SELECT payment_id, min(settled_at) AS captured_at FROM settlements WHERE kind = 'capture' GROUP BY payment_id)
"""

# Each week's balance follows from the one before, so this walks from week to week.
MERCHANT_PAYOUTS_SQL = "WITH RECURSIVE " + VALIDATED_CTE + _MERCHANT_CTE + """,
weeks AS (SELECT merchant_id, currency, CAST(date_trunc('week', settled_at) AS DATE) AS week_start,
                 CAST(coalesce(sum(amount_minor) FILTER (WHERE kind = 'capture'), 0) AS BIGINT) AS cap,
                 CAST(coalesce(sum(amount_minor) FILTER (WHERE kind = 'refund'), 0) AS BIGINT) AS ref,
                 CAST(coalesce(sum(amount_minor) FILTER (WHERE kind = 'chargeback'), 0) AS BIGINT) AS cb
          FROM lines JOIN pm USING (payment_id) WHERE kind IN ('capture', 'refund', 'chargeback') GROUP BY ALL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY merchant_id, currency ORDER BY week_start) AS nth FROM weeks),
run AS (SELECT merchant_id, currency, week_start, CAST(0 AS BIGINT) AS opening, cap, ref, cb, nth FROM numbered WHERE nth = 1
        UNION ALL
        SELECT w.merchant_id, w.currency, w.week_start, least(r.opening + r.cap - r.ref - r.cb, 0), w.cap, w.ref, w.cb, w.nth
        FROM run r JOIN numbered w ON w.merchant_id = r.merchant_id AND w.currency = r.currency AND w.nth = r.nth + 1)
SELECT merchant_id, currency, week_start, opening AS opening_minor, cap AS captured_minor, ref AS refunded_minor, cb AS chargeback_minor,
       greatest(opening + cap - ref - cb, 0) AS payout_minor, least(opening + cap - ref - cb, 0) AS closing_minor
FROM run
"""

REFUND_LATENCY_SQL = "WITH " + VALIDATED_CTE + _MERCHANT_CTE + """,
d AS (SELECT pm.merchant_id, (SELECT min(epoch_us(s.settled_at)) FROM settlements s
                              WHERE s.payment_id = c.payment_id AND s.kind = 'refund' AND s.settled_at >= c.captured_at)
             - epoch_us(c.captured_at) AS delay
      FROM captured c JOIN pm USING (payment_id))
SELECT merchant_id, count(*) AS n_captured, count(delay) AS n_refunded, quantile_cont(delay / 1e6, 0.5) AS median_s,
       quantile_cont(delay / 1e6, 0.9) AS p90_s, count(*) FILTER (WHERE delay <= 30 * 86400000000) / count(*) AS refunded_30d_share
FROM d GROUP BY merchant_id
"""

FX_EXPOSURE_SQL = "WITH " + VALIDATED_CTE + _MERCHANT_CTE + """,
span AS (SELECT currency, CAST(min(quoted_at) AS DATE) AS lo, CAST(max(quoted_at) AS DATE) AS hi FROM quotes GROUP BY currency),
days AS (SELECT currency, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
rates AS (SELECT d.currency, d.day, q.usd_rate FROM days d
          ASOF JOIN quotes q ON d.currency = q.currency AND CAST(d.day + INTERVAL 1 DAY AS TIMESTAMP) > q.quoted_at)
SELECT r.currency, r.day AS exposure_date, count(*) AS n_open, CAST(sum(c.amount_minor) AS BIGINT) AS open_minor, r.usd_rate AS close_rate,
       sum(c.amount_minor) / 100 * any_value(r.usd_rate) AS exposure_usd
FROM rates r JOIN clean c ON c.currency = r.currency AND c.status = 'approved' AND c.event_date <= r.day
LEFT JOIN captured k ON k.payment_id = c.payment_id
WHERE k.captured_at IS NULL OR k.captured_at >= r.day + INTERVAL 1 DAY
GROUP BY ALL
"""

MERCHANT_FEE_REVENUE_SQL = "WITH " + VALIDATED_CTE + _MERCHANT_CTE + """,
fees AS (SELECT c.payment_id, c.merchant_id, u.amount_usd * b.pct_fee + b.fixed_fee_usd AS fee
         FROM usd u JOIN clean c USING (payment_id)
         LEFT JOIN fee_bands b ON b.channel = c.channel AND u.amount_usd >= b.min_usd AND (b.max_usd IS NULL OR u.amount_usd < b.max_usd))
SELECT merchant_id, CAST(captured_at AS DATE) AS fee_date, count(*) AS n_payments, count(*) - count(fee) AS n_unpriced, coalesce(sum(fee), 0) AS fee_usd
FROM fees JOIN captured USING (payment_id) GROUP BY ALL
"""

SETTLEMENT_BATCH_AUDIT_SQL = """
WITH once AS (SELECT DISTINCT ON (batch_file, currency, settlement_id) * FROM settlements),
sums AS (SELECT batch_file, currency, count(*) AS n, count(*) FILTER (WHERE payment_id NOT IN (SELECT payment_id FROM payments)) AS n_unknown,
                coalesce(sum(amount_minor) FILTER (WHERE kind = 'capture'), 0) AS cap, coalesce(sum(amount_minor) FILTER (WHERE kind = 'refund'), 0) AS ref,
                coalesce(sum(amount_minor) FILTER (WHERE kind = 'chargeback'), 0) AS cb
         FROM once GROUP BY ALL),
total AS (SELECT batch_file, currency, count(*) AS n_lines FROM settlements GROUP BY ALL)
SELECT batch_file, currency, n_lines, n_lines - n AS n_repeated, n_unknown, CAST(cap AS BIGINT) AS captured_minor, CAST(ref AS BIGINT) AS refunded_minor,
       CAST(cb AS BIGINT) AS chargeback_minor
FROM total JOIN sums USING (batch_file, currency)
"""
