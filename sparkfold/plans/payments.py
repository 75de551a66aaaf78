"""Card-payment gateway pipeline: ingestion, currency conversion, fees, settlements.

Raw feeds are collapsed to one row per business key, normalised and
validated; the clean rows are published partitioned by date, failures go to
a quarantine table.  Exchange-rate and fee lookups join interval tables made of
quotes and fees, which Spark broadcasts while they are small.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold.functions.json import json_array_size, json_number, json_string, parse_object
from sparkfold.functions.time import epoch_micros
from sparkfold.operators.ranks import values_at_ranks
from sparkfold.session import shared_dir
from sparkfold.sources.tables import read_table
from sparkfold.sources.warehouse import open_table, table_dir, write_date_partitioned

VALID_STATUSES = ["approved", "declined", "error"]
SETTLEMENT_KINDS = ["capture", "refund", "chargeback"]
CLEAN_COLS = ["payment_id", "event_time", "received_at", "event_date", "account_id",
              "merchant_id", "amount_minor", "currency", "status", "channel", "billing", "tags",
              "payload"]
RAW_COLS = ["payment_id", "event_time", "received_at", "account_id", "merchant_id",
            "amount_minor", "currency", "status", "channel", "billing", "tags", "payload"]


def _clean_code(col: str) -> Column:
    """Trim spaces and tabs at both ends; an empty result becomes null."""
    t = F.trim(F.col(col), F.lit(" \t"))
    return F.when(t != "", t)


def first_deliveries(payments: DataFrame) -> DataFrame:
    """One row per payment_id: the whole delivery with the earliest received_at.

    ``min_by`` over a struct of the row keeps every column of that one
    delivery together, even if copies were to disagree.  Copies sharing
    (payment_id, received_at) are identical, so the choice is deterministic.
    The aggregate is partial on the map side, and a payment has only a
    handful of deliveries, so the shuffle on payment_id is not skewed.
    """
    rest = [c for c in payments.columns if c != "payment_id"]
    return (payments.groupBy("payment_id")
            .agg(F.min_by(F.struct(*rest), F.col("received_at")).alias("_d"))
            .select("payment_id", *[F.col(f"_d.{c}").alias(c) for c in rest])
            .select(*payments.columns))


def known_currencies(spark: SparkSession, base: str) -> DataFrame:
    """Distinct currency codes with at least one exchange-rate quote."""
    return read_table(spark, base, "fx_rates").select("currency").distinct()


# Columns the collapse and validation need, whatever a caller keeps.
VALIDATION_COLS = ["payment_id", "event_time", "received_at", "amount_minor", "currency",
                   "status"]


def validated_payments(spark: SparkSession, base: str, payments: DataFrame | None = None,
                       columns: list[str] | None = None) -> DataFrame:
    """Collapsed, normalised payments with ``reason``: the first validation rule broken, or null.

    Raw amount, currency and status are kept as ``raw_*`` for the quarantine.
    ``columns`` names the other payment columns a caller needs; the feed is
    projected to those before the collapse, so the scan never reads wide
    columns (the JSON payload) that the caller drops.  By default all are kept.
    """
    raw = payments if payments is not None else read_table(spark, base, "payments")
    if columns is not None:
        raw = raw.select(*[c for c in RAW_COLS if c in {*VALIDATION_COLS, *columns}])
    p = first_deliveries(raw)
    cur = known_currencies(spark, base).withColumn("_known", F.lit(True))
    codes = [F.upper(_clean_code("currency")).alias("currency"),
             F.lower(_clean_code("status")).alias("status")]
    if "channel" in p.columns:
        codes.append(F.lower(_clean_code("channel")).alias("channel"))
    norm = p.select(
        *[c for c in p.columns if c not in ("currency", "status", "channel")],
        F.col("currency").alias("raw_currency"), F.col("status").alias("raw_status"), *codes)
    j = norm.join(cur, on="currency", how="left")
    reason = (F.when(F.col("amount_minor").isNull(), "missing_amount")
              .when(F.col("amount_minor") <= 0, "bad_amount")
              .when(F.col("_known").isNull(), "bad_currency")
              .when(~F.coalesce(F.col("status").isin(*VALID_STATUSES), F.lit(False)), "bad_status"))
    return j.withColumn("reason", reason).withColumn("event_date", F.to_date("event_time")).drop(
        "_known")


def clean_payments_frame(spark: SparkSession, base: str, columns: list[str] | None = None
                         ) -> DataFrame:
    """Lazy clean payments (one valid row per payment_id), for downstream queries.

    With ``columns``, only those payment columns (plus the key, times, amount,
    currency, status and event_date) are read and returned.
    """
    v = validated_payments(spark, base, columns=columns).where(F.col("reason").isNull())
    return v.select(*[c for c in CLEAN_COLS if c in v.columns])


def rejected_payments_frame(spark: SparkSession, base: str) -> DataFrame:
    """Lazy quarantine rows: payments failing validation, raw values and the reason."""
    v = validated_payments(spark, base).where(F.col("reason").isNotNull())
    return v.select("payment_id", "received_at", "reason", "amount_minor",
                    F.col("raw_currency").alias("currency"), F.col("raw_status").alias("status"))


def ingest_payments(spark: SparkSession, base: str) -> tuple[str, str]:
    """Publish the clean table (partitioned by event_date) and the quarantine table.

    Validation runs once: the validated frame is written to a staging table
    and both outputs are split from it.  Writes overwrite, so a rerun on the
    same input replaces rather than duplicates.  Returns (clean, rejects) paths.
    """
    clean_path = table_dir(spark, base, "payments_clean")
    rejects_path = table_dir(spark, base, "payments_rejects")
    staged_path = table_dir(spark, base, "_payments_validated")
    validated_payments(spark, base).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    write_date_partitioned(staged.where(F.col("reason").isNull()).select(*CLEAN_COLS),
                           clean_path, "event_date", "payment_id")
    (staged.where(F.col("reason").isNotNull())
     .select("payment_id", "received_at", "reason", "amount_minor",
             F.col("raw_currency").alias("currency"), F.col("raw_status").alias("status"))
     .write.mode("overwrite").parquet(rejects_path))
    return clean_path, rejects_path


def payments_clean(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the payment feed and return the published clean table."""
    clean_path, _ = ingest_payments(spark, base)
    schema = clean_payments_frame(spark, base).schema
    return spark.read.schema(schema).parquet(clean_path).select(*CLEAN_COLS)


def payments_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the payment feed and return the published quarantine table."""
    _, rejects_path = ingest_payments(spark, base)
    return spark.read.parquet(rejects_path)


# ---------------------------------------------------------------- settlements

def settlements_clean_frame(spark: SparkSession, base: str) -> DataFrame:
    """One row per settlement_id, with its settle date and whether its payment exists."""
    s = read_table(spark, base, "settlements").dropDuplicates(["settlement_id"])
    known = read_table(spark, base, "payments").select("payment_id").distinct().withColumn(
        "has_payment", F.lit(True))
    return (s.join(known, on="payment_id", how="left")
            .select("settlement_id", "payment_id", "kind", "amount_minor", "currency",
                    "settled_at", F.to_date("settled_at").alias("settle_date"), "batch_file",
                    F.coalesce("has_payment", F.lit(False)).alias("has_payment")))


def settlements_clean(spark: SparkSession, base: str) -> DataFrame:
    """Load settlement lines once each into a table partitioned by settle_date.

    The table is rebuilt from all batch files with ``settlement_id`` as the
    key, so loading a batch file again adds no rows.
    """
    path = table_dir(spark, base, "settlements_clean")
    lines = settlements_clean_frame(spark, base)
    write_date_partitioned(lines, path, "settle_date", "settlement_id")
    return spark.read.schema(lines.schema).parquet(path).select(
        "settlement_id", "payment_id", "kind", "amount_minor", "currency", "settled_at",
        "settle_date", "batch_file", "has_payment")


# ---------------------------------------------------------------- currency

def rate_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Exchange-rate quotes as validity intervals cut at day boundaries.

    Each distinct quote is valid from its quoted_at until the next quote of
    its currency.  Intervals are split into per-day pieces (currency, day,
    from, to); the last quote of a currency is open-ended and is kept apart
    in :func:`last_rates`.  The table depends only on the quote feed, whose
    size does not grow with the payments.
    """
    fx = read_table(spark, base, "fx_rates").dropDuplicates(["currency", "quoted_at"])
    w = Window.partitionBy("currency").orderBy("quoted_at")
    iv = fx.withColumn("valid_to", F.lead("quoted_at").over(w)).where(
        F.col("valid_to").isNotNull())
    days = F.sequence(F.to_date("quoted_at"), F.to_date("valid_to"))
    pieces = iv.withColumn("day", F.explode(days))
    return pieces.select(
        "currency", "day", "quoted_at", "usd_rate",
        F.greatest(F.col("quoted_at"), F.col("day").cast("timestamp_ntz")).alias("valid_from"),
        F.least(F.col("valid_to"), F.date_add("day", 1).cast("timestamp_ntz")).alias(
            "valid_until"),
    ).where(F.col("valid_from") < F.col("valid_until"))


def last_rates(spark: SparkSession, base: str) -> DataFrame:
    """The latest quote of each currency (valid from then on)."""
    fx = read_table(spark, base, "fx_rates")
    return fx.groupBy("currency").agg(
        F.max_by(F.struct("quoted_at", "usd_rate"), F.col("quoted_at")).alias("_q")).select(
        "currency", F.col("_q.quoted_at").alias("last_quoted_at"),
        F.col("_q.usd_rate").alias("last_usd_rate"))


def with_rate_at(spark: SparkSession, base: str, df: DataFrame, currency: str, time_col: str
                 ) -> DataFrame:
    """Attach ``quoted_at`` and ``usd_rate`` of the latest quote at or before ``time_col``.

    An as-of join against the quote feed, done as an equi-join on
    (currency, day) with a range condition against the day-cut intervals,
    plus a lookup of the open-ended last quote.  Spark broadcasts the lookup
    tables while their size allows it.
    """
    iv = rate_intervals(spark, base).select(
        F.col("currency").alias("_ic"), F.col("day").alias("_id"), "valid_from", "valid_until",
        F.col("quoted_at").alias("_iq"), F.col("usd_rate").alias("_ir"))
    last = last_rates(spark, base).withColumnRenamed("currency", "_lc")
    d = df.withColumn("_day", F.to_date(time_col))
    t = F.col(time_col)
    cond = ((F.col(currency) == F.col("_ic")) & (F.col("_day") == F.col("_id"))
            & (F.col("valid_from") <= t) & (t < F.col("valid_until")))
    j = d.join(iv, cond, "left").drop("_ic", "_id", "valid_from", "valid_until")
    cond2 = (F.col(currency) == F.col("_lc")) & (F.col("last_quoted_at") <= t)
    j2 = j.join(last, cond2, "left").drop("_lc")
    return (j2.withColumn("quoted_at", F.coalesce("_iq", "last_quoted_at"))
            .withColumn("usd_rate", F.coalesce("_ir", "last_usd_rate"))
            .drop("_iq", "_ir", "last_quoted_at", "last_usd_rate", "_day"))


def payments_usd_frame(spark: SparkSession, base: str, clean: DataFrame | None = None
                       ) -> DataFrame:
    clean = clean if clean is not None else clean_payments_frame(
        spark, base, columns=["channel", "merchant_id"])
    p = clean.select("payment_id", "event_time", "currency", "amount_minor", "status", "channel",
                     "merchant_id")
    j = with_rate_at(spark, base, p, "currency", "event_time")
    return j.withColumn("amount_usd", F.col("amount_minor") / F.lit(100.0) * F.col("usd_rate"))


def payments_usd(spark: SparkSession, base: str) -> DataFrame:
    """Each clean payment in US dollars at the latest quote at or before its event time."""
    return payments_usd_frame(spark, base).select(
        "payment_id", "event_time", "currency", "amount_minor", "quoted_at", "usd_rate",
        "amount_usd")


def payment_fees_frame(spark: SparkSession, base: str) -> DataFrame:
    p = payments_usd_frame(spark, base).select("payment_id", "merchant_id", "channel", "amount_usd")
    bands = read_table(spark, base, "fee_bands")
    cond = ((p.channel == bands.channel) & (bands.min_usd <= p.amount_usd)
            & (bands.max_usd.isNull() | (p.amount_usd < bands.max_usd)))
    j = p.join(bands, cond, "left")
    return j.select(p.payment_id, p.merchant_id, p.channel, p.amount_usd, bands.band_id,
                    (p.amount_usd * bands.pct_fee + bands.fixed_fee_usd).alias("fee_usd"))


def payment_fees(spark: SparkSession, base: str) -> DataFrame:
    """Gateway fee of each clean payment from its channel and US-dollar amount band."""
    return payment_fees_frame(spark, base).drop("merchant_id")


def top_merchants_by_volume(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` merchants with the largest approved US-dollar volume, with names."""
    p = payments_usd_frame(spark, base).where(F.col("status") == "approved")
    vol = p.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("n_payments"),
                                       F.sum("amount_usd").alias("volume_usd"))
    order = [F.col("volume_usd").desc_nulls_last(), F.col("merchant_id").asc()]
    top = vol.orderBy(*order).limit(k)
    m = read_table(spark, base, "merchants").select("merchant_id", "name")
    j = top.join(m, on="merchant_id", how="left")
    return j.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "merchant_id",
                    "name", "n_payments", "volume_usd")


# ---------------------------------------------------------------- settlement money

def first_merchants(spark: SparkSession, base: str) -> DataFrame:
    """(payment_id, merchant_id) of every payment, from its earliest delivery."""
    p = read_table(spark, base, "payments").select("payment_id", "merchant_id", "received_at")
    return p.groupBy("payment_id").agg(F.min_by("merchant_id", "received_at").alias("merchant_id"))


def merchant_lines(spark: SparkSession, base: str, settle_date: date | None = None) -> DataFrame:
    """Settlement lines of known payments, each once, with settle_date and the payment's merchant.

    With ``settle_date`` only that date's lines are read.
    """
    lines = read_table(spark, base, "settlements")
    if settle_date:
        day = F.lit(settle_date).cast("timestamp_ntz")
        lines = lines.where((F.col("settled_at") >= day) & (F.col("settled_at") < day + F.expr("INTERVAL 1 DAY")))
    lines = lines.select("settlement_id", "payment_id", "kind", "amount_minor", "currency", "settled_at")
    return (lines.dropDuplicates(["settlement_id"]).withColumn("settle_date", F.to_date("settled_at"))
            .join(first_merchants(spark, base), "payment_id"))


def merchant_daily_net_frame(spark: SparkSession, base: str, settle_date: date | None = None) -> DataFrame:
    s = merchant_lines(spark, base, settle_date)
    j = with_rate_at(spark, base, s, "currency", "settled_at").where(
        F.col("usd_rate").isNotNull())
    usd = F.col("amount_minor") / F.lit(100.0) * F.col("usd_rate")

    def kind_sum(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, usd)), F.lit(0.0))

    agg = j.groupBy("merchant_id", "settle_date").agg(
        F.count(F.lit(1)).alias("n_lines"), kind_sum("capture").alias("captured_usd"),
        kind_sum("refund").alias("refunded_usd"), kind_sum("chargeback").alias("chargeback_usd"))
    return agg.withColumn("net_usd", F.col("captured_usd") - F.col("refunded_usd")
                          - F.col("chargeback_usd"))


def merchant_daily_net(spark: SparkSession, base: str, settle_date: date | None = None) -> DataFrame:
    """Daily settled US-dollar money per merchant, written partitioned by settle_date.

    With ``settle_date`` only that date is computed again and replaced, even if
    it has no line any more.  The whole table is returned in either case.
    """
    path = table_dir(spark, base, "merchant_daily_net")
    net = merchant_daily_net_frame(spark, base, settle_date)
    if settle_date:
        net.drop("settle_date").write.mode("overwrite").parquet(f"{path}/settle_date={settle_date.isoformat()}")
    else:
        write_date_partitioned(net, path, "settle_date", "merchant_id")
    return spark.read.schema(net.schema).parquet(path).select(
        "merchant_id", "settle_date", "n_lines", "captured_usd", "refunded_usd",
        "chargeback_usd", "net_usd")


def merchant_chargeback_rates(spark: SparkSession, base: str) -> DataFrame:
    """Chargeback lines over capture lines per merchant with at least one capture."""
    s = merchant_lines(spark, base)
    agg = s.groupBy("merchant_id").agg(
        F.count_if(F.col("kind") == "capture").alias("n_captures"),
        F.count_if(F.col("kind") == "chargeback").alias("n_chargebacks"))
    return agg.where(F.col("n_captures") > 0).withColumn(
        "chargeback_rate", F.col("n_chargebacks") / F.col("n_captures"))


def settlement_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Classify each approved payment and each settled payment_id by how it settled."""
    approved = clean_payments_frame(spark, base, columns=[]).where(
        F.col("status") == "approved").select(
        "payment_id", F.col("amount_minor").alias("authorized_minor"))
    s = settlements_clean_frame(spark, base)

    def kind_sum(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("amount_minor"))),
                          F.lit(0).cast("bigint"))

    sums = s.groupBy("payment_id").agg(
        kind_sum("capture").alias("captured_minor"), kind_sum("refund").alias("refunded_minor"),
        kind_sum("chargeback").alias("chargeback_minor"),
        F.bool_or("has_payment").alias("has_payment"))
    j = approved.join(sums, on="payment_id", how="full")
    zero = F.lit(0).cast("bigint")
    cap = F.coalesce("captured_minor", zero)
    state = (F.when(F.col("has_payment") == F.lit(False), "orphan")
             .when(F.col("authorized_minor").isNull(), "not_approved")
             .when(cap == 0, "uncaptured")
             .when(cap < F.col("authorized_minor"), "partial")
             .when(cap == F.col("authorized_minor"), "captured")
             .otherwise("over_captured"))
    return j.select("payment_id", "authorized_minor", cap.alias("captured_minor"),
                    F.coalesce("refunded_minor", zero).alias("refunded_minor"),
                    F.coalesce("chargeback_minor", zero).alias("chargeback_minor"),
                    state.alias("state"))


# ---------------------------------------------------------------- profiles

def late_arrival_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per event date and lag bucket: payments and how many were redelivered."""
    p = read_table(spark, base, "payments").select("payment_id", "event_time", "received_at")
    per = p.groupBy("payment_id").agg(
        F.min("received_at").alias("first_received"), F.first("event_time").alias("event_time"),
        (F.max("received_at") > F.min("received_at")).alias("redelivered"))
    lag = epoch_micros("first_received") - epoch_micros("event_time")
    minute = 60 * 1_000_000
    bucket = (F.when(lag < 0, "early").when(lag < minute, "under_1m")
              .when(lag < 60 * minute, "under_1h").when(lag < 24 * 60 * minute, "under_1d")
              .otherwise("later"))
    return (per.select(F.to_date("event_time").alias("event_date"), bucket.alias("bucket"),
                       "redelivered")
            .groupBy("event_date", "bucket")
            .agg(F.count(F.lit(1)).alias("n_payments"),
                 F.count_if("redelivered").alias("n_redelivered")))


def payload_fields(spark: SparkSession, base: str) -> DataFrame:
    """Typed device and risk fields from each clean payment's JSON payload."""
    p = clean_payments_frame(spark, base, columns=["payload"]).select("payment_id", "payload")
    v = parse_object("payload")
    return p.withColumn("_v", v).select(
        "payment_id",
        F.col("_v").isNotNull().alias("payload_ok"),
        json_string(F.col("_v"), "$.device.os").alias("os"),
        json_string(F.col("_v"), "$.device.fp").alias("fp"),
        json_number(F.col("_v"), "$.risk.score").alias("risk_score"),
        json_array_size(F.col("_v"), "$.risk.rules").alias("n_rules"),
        json_string(F.col("_v"), "$.three_ds.result").alias("three_ds_result"),
    )


def tag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Payments and distinct merchants per trimmed, non-empty tag of clean payments."""
    p = clean_payments_frame(spark, base, columns=["merchant_id", "tags"]).select(
        "payment_id", "merchant_id", "tags")
    tags = p.select("payment_id", "merchant_id",
                    F.explode(F.array_distinct(F.filter(
                        F.transform("tags", lambda t: F.trim(t, F.lit(" \t\n\r"))),
                        lambda t: t.isNotNull() & (t != "")))).alias("tag"))
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n_payments"),
                                   F.count_distinct("merchant_id").alias("n_merchants"))


def approx_distinct_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Rows and HyperLogLog estimate of distinct payer accounts per merchant.

    Sketches are built per task and merged, so a merchant holding a large
    share of the feed costs no more than a small one in the final stage.  The
    sketch of a merchant with few accounts is a short list of them, so very many
    merchants take little memory.  At 2^14 registers the standard error is 0.8 %.
    """
    p = read_table(spark, base, "payments").select("merchant_id", "account_id")
    return p.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("account_id", 14)).alias("accounts_est"))


def approx_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Median, p90 and p99 of approved amounts per currency, each an amount of the group.

    The estimate for q is the value at the rank nearest to q * n, which keeps
    the error within 0.01 * n for small groups too (the next-rank rule of a
    sketch can miss by almost one rank).
    """
    p = clean_payments_frame(spark, base, columns=[]).where(F.col("status") == "approved")

    def nearest(n: Column) -> list[Column]:
        return [F.greatest(F.lit(1), F.least(n, F.round(n * q))) - 1 for q in (0.5, 0.9, 0.99)]

    found = values_at_ranks(p, ["currency"], "amount_minor", nearest)
    return found.select("currency", F.col("n").alias("n_payments"), *(F.col("values")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))))


# ---------------------------------------------------------------- quotes

def fx_daily_close(spark: SparkSession, base: str) -> DataFrame:
    """Daily closing rate per currency, carried forward over days without quotes.

    One row per currency and calendar date from its first to its last quote
    date.  The window runs per currency over days, so its size is bounded by
    the quote span, not by data volume.
    """
    fx = read_table(spark, base, "fx_rates").dropDuplicates(["currency", "quoted_at"])
    fx = fx.withColumn("quote_date", F.to_date("quoted_at"))
    daily = fx.groupBy("currency", "quote_date").agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.max_by("usd_rate", F.col("quoted_at")).alias("_close"))
    span = fx.groupBy("currency").agg(F.min("quote_date").alias("_lo"),
                                      F.max("quote_date").alias("_hi"))
    days = span.select("currency", F.explode(F.sequence("_lo", "_hi")).alias("quote_date"))
    j = days.join(daily, on=["currency", "quote_date"], how="left")
    w = (Window.partitionBy("currency").orderBy("quote_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return j.select("currency", "quote_date",
                    F.last("_close", ignorenulls=True).over(w).alias("close_rate"),
                    F.coalesce("n_quotes", F.lit(0).cast("bigint")).alias("n_quotes"))


# ---------------------------------------------------------------- incremental

REJECT_DDL = ("payment_id bigint, received_at timestamp_ntz, reason string, amount_minor bigint, "
              "currency string, status string")


def apply_arrival_batch(spark: SparkSession, base: str, batch: DataFrame, table: str,
                        quarantine: str) -> None:
    """Merge arrival rows into the clean table and the quarantine by payment_id.

    A payment is judged once, by its first delivery: an id that either table
    holds keeps its row there, so a redelivery, a corrected copy or a
    re-applied batch changes nothing.  Only the ids of the two tables are read.
    New clean rows are appended to the partition of their own event_date, late
    rows included.  The validated batch is written to the shared folder first,
    so both tables get their rows from the same state.
    """
    shared_dir(spark)
    schema = clean_payments_frame(spark, base).schema
    seen = open_table(spark, table, schema, "event_date").select("payment_id").union(
        open_table(spark, quarantine, REJECT_DDL).select("payment_id"))
    new = validated_payments(spark, base, batch).join(seen, "payment_id", "left_anti").checkpoint()
    write_date_partitioned(new.where(F.col("reason").isNull()).select(*CLEAN_COLS), table,
                           "event_date", "payment_id", mode="append")
    new.where(F.col("reason").isNotNull()).select(
        "payment_id", "received_at", "reason", "amount_minor", F.col("raw_currency").alias("currency"),
        F.col("raw_status").alias("status")).write.mode("append").parquet(quarantine)


def arrival_dates(raw: DataFrame) -> list:
    """Distinct calendar dates of received_at, in order (one per arrival batch)."""
    return [r[0] for r in raw.select(F.to_date("received_at").alias("d")).distinct()
            .orderBy("d").collect()]


def payments_incremental_merge(spark: SparkSession, base: str,
                               batches_per_merge: int | None = None) -> DataFrame:
    """Apply the payment feed by arrival date to a clean table, resumably.

    The feed is cut into arrival batches by the calendar date of received_at
    and applied in date order.  Each applied date is recorded in a progress
    table after its merge commits; a restarted run skips recorded dates and
    resumes at the first unapplied one.  A merge interrupted before its
    progress record is re-applied safely because the merge is idempotent.

    Inserting only unseen payment_ids composes: applying consecutive batches
    one at a time gives the same table as applying their union at once (the
    earliest delivery of a payment always lands first, and deliveries agree
    on every column but received_at).  So when several dates are pending -- a
    first load or a catch-up after downtime -- up to ``batches_per_merge``
    consecutive dates (default: all pending) are merged in one pass instead
    of one Spark job per day.  A scheduled daily run has one pending date.
    The list of arrival dates is one small row per day.
    """
    table = table_dir(spark, base, "payments_merged")
    quarantine = table_dir(spark, base, "payments_merged_rejects")
    progress = table_dir(spark, base, "payments_merged_progress")
    raw = read_table(spark, base, "payments")
    done = {r[0] for r in open_table(spark, progress, "arrival_date date").collect()}
    pending = [d for d in arrival_dates(raw) if d not in done]
    step = batches_per_merge or max(1, len(pending))
    for i in range(0, len(pending), step):
        group = pending[i:i + step]
        lo = F.lit(group[0]).cast("timestamp_ntz")
        hi = F.date_add(F.lit(group[-1]), 1).cast("timestamp_ntz")
        batch = raw.where((F.col("received_at") >= lo) & (F.col("received_at") < hi))
        apply_arrival_batch(spark, base, batch, table, quarantine)
        spark.createDataFrame([(d,) for d in group], "arrival_date date").write.mode(
            "append").parquet(progress)
    schema = clean_payments_frame(spark, base).schema
    return open_table(spark, table, schema, "event_date").select(*CLEAN_COLS)


# Reference SQL (DuckDB dialect) stating what each query above returns; the
# tests run it over the same tables and compare.

VALIDATED_CTE = """
first AS (SELECT * FROM payments
          QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1),
norm AS (SELECT payment_id, event_time, received_at, CAST(event_time AS DATE) AS event_date,
                account_id, merchant_id, amount_minor,
                nullif(upper(trim(currency, ' ' || chr(9))), '') AS currency,
                nullif(lower(trim(status, ' ' || chr(9))), '') AS status,
                nullif(lower(trim(channel, ' ' || chr(9))), '') AS channel,
                billing, tags, payload, currency AS raw_currency, status AS raw_status
         FROM first),
validated AS (SELECT *, CASE
                WHEN amount_minor IS NULL THEN 'missing_amount'
                WHEN amount_minor <= 0 THEN 'bad_amount'
                WHEN currency IS NULL OR currency NOT IN (SELECT currency FROM fx_rates)
                  THEN 'bad_currency'
                WHEN status IS NULL OR status NOT IN ('approved', 'declined', 'error')
                  THEN 'bad_status' END AS reason
              FROM norm),
clean AS (SELECT payment_id, event_time, received_at, event_date, account_id, merchant_id,
                 amount_minor, currency, status, channel, billing, tags, payload
          FROM validated WHERE reason IS NULL),
quotes AS (SELECT DISTINCT currency, quoted_at, usd_rate FROM fx_rates),
usd AS (SELECT c.payment_id, c.event_time, c.currency, c.amount_minor, q.quoted_at, q.usd_rate,
               c.amount_minor / 100 * q.usd_rate AS amount_usd
        FROM clean c ASOF LEFT JOIN quotes q
          ON c.currency = q.currency AND c.event_time >= q.quoted_at),
lines AS (SELECT * FROM settlements
          QUALIFY row_number() OVER (PARTITION BY settlement_id ORDER BY batch_file) = 1)
"""

PAYMENTS_CLEAN_SQL = "WITH " + VALIDATED_CTE + "SELECT * FROM clean"

PAYMENTS_REJECTS_SQL = "WITH " + VALIDATED_CTE + """
SELECT payment_id, received_at, reason, amount_minor, raw_currency AS currency,
       raw_status AS status
FROM validated WHERE reason IS NOT NULL
"""

SETTLEMENTS_CLEAN_SQL = "WITH " + VALIDATED_CTE + """
SELECT settlement_id, payment_id, kind, amount_minor, currency, settled_at,
       CAST(settled_at AS DATE) AS settle_date, batch_file,
       payment_id IN (SELECT payment_id FROM payments) AS has_payment
FROM lines
"""

PAYMENTS_USD_SQL = "WITH " + VALIDATED_CTE + "SELECT * FROM usd"

PAYMENT_FEES_SQL = "WITH " + VALIDATED_CTE + """
SELECT u.payment_id, c.channel, u.amount_usd, b.band_id,
       u.amount_usd * b.pct_fee + b.fixed_fee_usd AS fee_usd
FROM usd u JOIN clean c USING (payment_id)
LEFT JOIN fee_bands b ON b.channel = c.channel AND u.amount_usd >= b.min_usd
                     AND (b.max_usd IS NULL OR u.amount_usd < b.max_usd)
"""

TOP_MERCHANTS_BY_VOLUME_SQL = "WITH " + VALIDATED_CTE + """,
vol AS (SELECT c.merchant_id, count(*) AS n_payments, sum(u.amount_usd) AS volume_usd
        FROM usd u JOIN clean c USING (payment_id) WHERE c.status = 'approved'
        GROUP BY c.merchant_id)
SELECT CAST(row_number() OVER (ORDER BY volume_usd DESC NULLS LAST, merchant_id) AS INTEGER)
         AS rank, merchant_id, m.name, n_payments, volume_usd
FROM vol LEFT JOIN merchants m USING (merchant_id)
QUALIFY rank <= 10
"""

_SETTLED_USD_CTE = """,
pm AS (SELECT payment_id, arg_min(merchant_id, received_at) AS merchant_id FROM payments GROUP BY payment_id),
settled AS (SELECT pm.merchant_id, l.kind, CAST(l.settled_at AS DATE) AS settle_date,
                   l.amount_minor / 100 * q.usd_rate AS usd
            FROM lines l JOIN pm USING (payment_id)
            ASOF JOIN quotes q ON l.currency = q.currency AND l.settled_at >= q.quoted_at)
"""

MERCHANT_DAILY_NET_SQL = "WITH " + VALIDATED_CTE + _SETTLED_USD_CTE + """
SELECT merchant_id, settle_date, count(*) AS n_lines,
       coalesce(sum(usd) FILTER (WHERE kind = 'capture'), 0) AS captured_usd,
       coalesce(sum(usd) FILTER (WHERE kind = 'refund'), 0) AS refunded_usd,
       coalesce(sum(usd) FILTER (WHERE kind = 'chargeback'), 0) AS chargeback_usd,
       captured_usd - refunded_usd - chargeback_usd AS net_usd
FROM settled GROUP BY merchant_id, settle_date
"""

MERCHANT_CHARGEBACK_RATES_SQL = "WITH " + VALIDATED_CTE + """,
pm AS (SELECT payment_id, arg_min(merchant_id, received_at) AS merchant_id FROM payments GROUP BY payment_id)
SELECT merchant_id, count(*) FILTER (WHERE kind = 'capture') AS n_captures,
       count(*) FILTER (WHERE kind = 'chargeback') AS n_chargebacks,
       n_chargebacks / n_captures AS chargeback_rate
FROM lines JOIN pm USING (payment_id)
GROUP BY merchant_id HAVING n_captures > 0
"""

SETTLEMENT_RECONCILIATION_SQL = "WITH " + VALIDATED_CTE + """,
auth AS (SELECT payment_id, amount_minor FROM clean WHERE status = 'approved'),
sums AS (SELECT payment_id,
                coalesce(sum(amount_minor) FILTER (WHERE kind = 'capture'), 0) AS cap,
                coalesce(sum(amount_minor) FILTER (WHERE kind = 'refund'), 0) AS ref,
                coalesce(sum(amount_minor) FILTER (WHERE kind = 'chargeback'), 0) AS cb
         FROM lines GROUP BY payment_id),
pop AS (SELECT payment_id FROM auth UNION SELECT payment_id FROM settlements)
SELECT pop.payment_id, auth.amount_minor AS authorized_minor,
       CAST(coalesce(cap, 0) AS BIGINT) AS captured_minor,
       CAST(coalesce(ref, 0) AS BIGINT) AS refunded_minor,
       CAST(coalesce(cb, 0) AS BIGINT) AS chargeback_minor,
       CASE WHEN pop.payment_id NOT IN (SELECT payment_id FROM payments) THEN 'orphan'
            WHEN auth.payment_id IS NULL THEN 'not_approved'
            WHEN coalesce(cap, 0) = 0 THEN 'uncaptured'
            WHEN cap < auth.amount_minor THEN 'partial'
            WHEN cap = auth.amount_minor THEN 'captured'
            ELSE 'over_captured' END AS state
FROM pop LEFT JOIN auth USING (payment_id) LEFT JOIN sums USING (payment_id)
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH p AS (SELECT payment_id, min(event_time) AS event_time,
                  epoch_us(min(received_at)) - epoch_us(min(event_time)) AS lag_us,
                  count(DISTINCT received_at) AS n_rx
           FROM payments GROUP BY payment_id)
SELECT CAST(event_time AS DATE) AS event_date,
       CASE WHEN lag_us < 0 THEN 'early' WHEN lag_us < 60000000 THEN 'under_1m'
            WHEN lag_us < 3600000000 THEN 'under_1h' WHEN lag_us < 86400000000 THEN 'under_1d'
            ELSE 'later' END AS bucket,
       count(*) AS n_payments, count(*) FILTER (WHERE n_rx >= 2) AS n_redelivered
FROM p GROUP BY ALL
"""

TAG_COUNTS_SQL = "WITH " + VALIDATED_CTE + """,
t AS (SELECT DISTINCT payment_id, merchant_id, trim(tag) AS tag
      FROM (SELECT payment_id, merchant_id, unnest(tags) AS tag FROM clean)
      WHERE tag IS NOT NULL AND trim(tag) <> '')
SELECT tag, count(*) AS n_payments, count(DISTINCT merchant_id) AS n_merchants
FROM t GROUP BY tag
"""

PAYLOAD_FIELDS_SQL = "WITH " + VALIDATED_CTE + """,
v AS (SELECT payment_id, CASE WHEN json_valid(payload) THEN payload END AS j FROM clean),
p AS (SELECT payment_id, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS j FROM v)
SELECT payment_id, j IS NOT NULL AS payload_ok,
       CASE WHEN json_type(j, '$.device.os') = 'VARCHAR' THEN j ->> '$.device.os' END AS os,
       CASE WHEN json_type(j, '$.device.fp') = 'VARCHAR' THEN j ->> '$.device.fp' END AS fp,
       CASE WHEN json_type(j, '$.risk.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(j, '$.risk.score') AS DOUBLE) END AS risk_score,
       CASE WHEN json_type(j, '$.risk.rules') = 'ARRAY'
            THEN CAST(json_array_length(j, '$.risk.rules') AS INTEGER) END AS n_rules,
       CASE WHEN json_type(j, '$.three_ds.result') = 'VARCHAR'
            THEN j ->> '$.three_ds.result' END AS three_ds_result
FROM p
"""

FX_DAILY_CLOSE_SQL = """
WITH q AS (SELECT DISTINCT currency, quoted_at, usd_rate FROM fx_rates),
r AS (SELECT currency, CAST(min(quoted_at) AS DATE) AS lo, CAST(max(quoted_at) AS DATE) AS hi
      FROM q GROUP BY currency),
d AS (SELECT currency, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS quote_date
      FROM r),
n AS (SELECT currency, CAST(quoted_at AS DATE) AS quote_date, count(*) AS n_quotes
      FROM q GROUP BY ALL)
SELECT d.currency, d.quote_date, q.usd_rate AS close_rate, coalesce(n.n_quotes, 0) AS n_quotes
FROM d ASOF JOIN q ON d.currency = q.currency
                  AND CAST(d.quote_date + INTERVAL 1 DAY AS TIMESTAMP) > q.quoted_at
LEFT JOIN n ON n.currency = d.currency AND n.quote_date = d.quote_date
"""
