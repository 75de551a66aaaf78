"""A fraud rule over two payment streams: many payments of one account within a few minutes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold.functions.time import epoch_micros
from sparkfold.streaming.runner import job_paths, read_log, read_stream, run_batches

MINUTES = 10
LEAST = 5
LANDED = "feed string, id bigint, account_id bigint, at timestamp_ntz, merchant_id bigint, live boolean, day date, batch int"
ALERTS = "account_id bigint, hour timestamp_ntz, window_end timestamp_ntz, n_payments bigint, merchant_ids array<bigint>"


def payment_places(deliveries: DataFrame) -> DataFrame:
    """Where each payment stands after its earliest delivery, and where other deliveries have put it before.

    ``deliveries`` is a stream of feed, id, received_at, account_id, merchant_id
    and event_time.  Per payment the state holds the earliest delivery and the
    accounts and times that any delivery named, which is nearly always one.
    ``live`` marks the place that holds now.
    """
    place = F.struct("account_id", F.col("event_time").alias("at"))
    state = deliveries.groupBy("feed", "id").agg(
        F.min_by(F.struct("account_id", F.col("event_time").alias("at"), "merchant_id"), "received_at").alias("now"),
        F.collect_set(place).alias("places"))
    places = state.select("feed", "id", "now", F.explode("places").alias("place")).where("place.account_id is not null")
    live = F.col("place.account_id").eqNullSafe(F.col("now.account_id")) & (F.col("place.at") == F.col("now.at"))
    return places.select("feed", "id", "place.account_id", "place.at", "now.merchant_id", live.alias("live"), F.to_date("place.at").alias("day"))


def velocity_windows(payments: DataFrame, minutes: int = MINUTES, least: int = LEAST) -> DataFrame:
    """(account_id, window_end, n_payments, merchant_ids) of each payment time with ``least`` payments in the ``minutes`` up to it.

    ``payments`` has account_id, at and merchant_id.  Payments are grouped by
    hour, and those near the end of an hour count in the next one too, so that a
    busy account is spread over tasks.
    """
    times = payments.groupBy("account_id", "at").agg(F.count("*").alias("n"), F.collect_set("merchant_id").alias("m"))
    times = times.withColumn("hour", F.date_trunc("hour", "at").cast("timestamp_ntz"))
    spill = times.withColumn("hour", F.date_trunc("hour", F.col("at") + F.expr(f"INTERVAL {minutes} MINUTES")).cast("timestamp_ntz")).where(
        F.col("hour") > F.col("at"))
    rows = times.withColumn("own", F.lit(True)).unionByName(spill.withColumn("own", F.lit(False))).withColumn("us", epoch_micros("at"))
    back = Window.partitionBy("account_id", "hour").orderBy("us").rangeBetween(-minutes * 60_000_000 + 1, 0)
    counted = rows.withColumn("n_payments", F.sum("n").over(back)).withColumn("near", F.when(F.col("n_payments") >= least, F.collect_list("m").over(back)))
    return counted.where(F.col("own") & (F.col("n_payments") >= least)).select(
        "account_id", "hour", F.col("at").alias("window_end"), "n_payments", F.array_sort(F.array_distinct(F.flatten("near"))).alias("merchant_ids"))


def payment_velocity_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts with five or more card and wallet payments within ten minutes, kept current as both feeds arrive.

    Each micro-batch lands the places of its payments by day.  Then it judges
    again the hours of accounts in which a place is new or has changed, from the
    payments of nearby days, and lands their alerts.  An hour's alerts are those
    of the last batch that judged it.  So a payment counts in all its windows
    however late it comes, a corrected one leaves those it was in, and a batch
    that is replayed replaces its own rows.
    """
    out, ck = job_paths(spark, base, "velocity_alerts")
    landed = f"{out}-landed"
    feeds = [read_stream(spark, base, name).select(F.lit(name).alias("feed"), F.col(key).alias("id"), "received_at", "account_id", "merchant_id", "event_time")
             for name, key in (("payments", "payment_id"), ("wallet_payments", "wallet_payment_id"))]

    def judge(batch: DataFrame, batch_id: int) -> DataFrame:
        batch.write.mode("overwrite").partitionBy("day").parquet(f"{landed}/batch={batch_id}")
        log = spark.read.schema(LANDED).parquet(landed).where(F.col("batch") <= batch_id)
        new = log.where(F.col("batch") == batch_id)
        hour = lambda minutes: F.date_trunc("hour", F.col("at") + F.expr(f"INTERVAL {minutes} MINUTES")).cast("timestamp_ntz")
        touched = new.select("account_id", F.explode(F.array_distinct(F.array(hour(0), hour(MINUTES)))).alias("hour")).distinct()
        days = {r.day + timedelta(n) for r in new.select("day").distinct().collect() for n in (-1, 0, 1)}  # one small row for each day
        near = log.where(F.col("day").isin(sorted(days))).join(touched.select("account_id").distinct(), "account_id", "left_semi")
        latest = near.groupBy("feed", "id", "account_id", "at").agg(F.max_by(F.struct("live", "merchant_id"), "batch").alias("last"))
        payments = latest.where("last.live").select("account_id", "at", "last.merchant_id")
        return touched.join(velocity_windows(payments), ["account_id", "hour"], "left")

    run_batches(payment_places(feeds[0].unionByName(feeds[1])), out, ck, transform=judge)
    alerts = read_log(spark, out, ALERTS)
    last = alerts.groupBy("account_id", "hour").agg(F.max("batch").alias("batch"))
    return alerts.where("window_end is not null").join(last, ["account_id", "hour", "batch"]).select(
        "account_id", (F.col("window_end") - F.expr(f"INTERVAL {MINUTES} MINUTES")).alias("window_start"), "window_end", "n_payments", "merchant_ids")


# Reference SQL (DuckDB dialect) stating what the query above returns.
PAYMENT_VELOCITY_ALERTS_SQL = """
WITH deliveries AS (SELECT 'card' AS feed, payment_id AS id, received_at, account_id, merchant_id, event_time FROM payments
                    UNION ALL
                    SELECT 'wallet', wallet_payment_id, received_at, account_id, merchant_id, event_time FROM wallet_payments),
p AS (SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY feed, id ORDER BY received_at) = 1),
ends AS (SELECT DISTINCT account_id, event_time FROM p WHERE account_id IS NOT NULL)
SELECT e.account_id, e.event_time - INTERVAL 10 MINUTE AS window_start, e.event_time AS window_end, count(*) AS n_payments,
       list_sort(list(DISTINCT p.merchant_id)) AS merchant_ids
FROM ends e JOIN p ON p.account_id = e.account_id AND p.event_time <= e.event_time AND p.event_time > e.event_time - INTERVAL 10 MINUTE
GROUP BY ALL HAVING count(*) >= 5
"""
