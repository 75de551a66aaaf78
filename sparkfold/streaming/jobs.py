"""Streaming jobs over the event log and the payment and settlement feeds.

Each job reads its tables as file streams, runs to the end of the available
input (``availableNow``) with its checkpoint on shared storage, and returns
the table it maintains.  Rerunning a job resumes from its checkpoint: input
already processed is not read again, so nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sparkfold.functions.time import epoch_micros
from sparkfold.operators.joins import band_join
from sparkfold.plans.events import gap_sessions
from sparkfold.plans.payments import (VALIDATED_CTE, VALID_STATUSES, _clean_code, first_deliveries,
                                      known_currencies)
from sparkfold.sources.tables import SCHEMAS
from sparkfold.streaming.runner import (job_paths, landed_rows, latest_by_key, read_log, read_stream, run_batches,
                                        run_pairs)


# ---------------------------------------------------------------- events

def events_dedup_stream(spark: SparkSession, base: str) -> DataFrame:
    """One row per event_id with its earliest ts, maintained by a streaming aggregation."""
    out, ck = job_paths(spark, base, "events_dedup")
    ev = read_stream(spark, base, "events")
    cols = ["user_id", "event_type", "value", "props"]
    agg = ev.groupBy("event_id").agg(
        F.min("ts").alias("ts"),
        F.min_by(F.struct(*cols), F.col("ts")).alias("_r"),
        F.first(F.struct(*cols)).alias("_any"))
    rows = agg.select("event_id", "ts", *[
        F.coalesce(F.col("_r"), F.col("_any"))[c].alias(c) for c in cols])
    run_batches(rows, out, ck)
    ddl = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
    return latest_by_key(spark, out, ["event_id"], ddl).select(
        "event_id", "ts", "user_id", "event_type", "value", "props")


def _window_counts(spark: SparkSession, base: str, job: str, slide: str | None) -> DataFrame:
    out, ck = job_paths(spark, base, job)
    ev = read_stream(spark, base, "events").where(F.col("ts").isNotNull())
    w = F.window("ts", "1 hour", slide) if slide else F.window("ts", "1 hour")
    agg = ev.groupBy(w.alias("w"), "event_type").agg(
        F.count(F.lit(1)).alias("n_events"), F.sum("value").alias("value_sum"))
    rows = agg.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                      F.col("w.end").cast("timestamp_ntz").alias("window_end"),
                      "event_type", "n_events", "value_sum")
    run_batches(rows, out, ck)
    ddl = ("window_start timestamp_ntz, event_type string, window_end timestamp_ntz, "
           "n_events bigint, value_sum double")
    return latest_by_key(spark, out, ["window_start", "event_type"], ddl).select(
        "window_start", "window_end", "event_type", "n_events", "value_sum")


def event_type_tumbling(spark: SparkSession, base: str) -> DataFrame:
    """Streaming counts and value sums per event type in one-hour tumbling windows.

    No watermark: the state is one row per (hour, type), which grows with
    the time span, not with the data, so every late row is still counted.
    """
    return _window_counts(spark, base, "event_type_tumbling", None)


def event_type_sliding(spark: SparkSession, base: str) -> DataFrame:
    """Streaming counts and value sums per event type in one-hour windows every 15 minutes."""
    return _window_counts(spark, base, "event_type_sliding", "15 minutes")


CLICK_OUT = ("click_event_id long, purchase_event_id long, user_id long, click_ts timestamp_ntz, "
             "purchase_ts timestamp_ntz")


def clicks_to_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Each click with the same user's purchases in the next hour, kept current as events arrive.

    No event is too late to be paired, in whatever order the feed comes.
    """
    out, ck = job_paths(spark, base, "clicks_to_purchases")
    rows = read_stream(spark, base, "events").where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull()
        & F.col("event_type").isin("click", "purchase")).select(
        "event_id", "user_id", "event_type", "ts", F.to_date("ts").alias("day"))

    def pairs(left: DataFrame, right: DataFrame) -> DataFrame:
        clicks = left.where(F.col("event_type") == "click").select(
            F.col("event_id").alias("click_event_id"), "user_id", F.col("ts").alias("click_ts"))
        buys = right.where(F.col("event_type") == "purchase").select(
            F.col("event_id").alias("purchase_event_id"), "user_id",
            F.col("ts").alias("purchase_ts"))
        return band_join(clicks, buys, ["user_id"], "click_ts", "purchase_ts", 0, 3600).select(
            "click_event_id", "purchase_event_id", "user_id", "click_ts", "purchase_ts")

    run_pairs(rows, out, ck, 1, pairs)
    return read_log(spark, out, CLICK_OUT).drop("batch")


def _land(spark: SparkSession, base: str, name: str, job: str, columns: list[str]) -> DataFrame:
    """Land ``columns`` of a table's stream exactly once and return what has landed."""
    out, ck = job_paths(spark, base, job)
    rows = read_stream(spark, base, name).select(*columns)
    run_batches(rows, out, ck, "append")
    kinds = dict(c.split() for c in SCHEMAS[name].split(", ") if c.count(" ") == 1)
    return read_log(spark, out, ", ".join(f"{c} {kinds[c]}" for c in columns)).drop("batch")


def user_sessions_stream(spark: SparkSession, base: str) -> DataFrame:
    """User sessions (30-minute gap) over the event stream landed exactly once.

    Sessions can merge when a late event bridges two of them, so they are
    computed from the landed table, which gives the same final result
    whatever the arrival order.
    """
    ev = _land(spark, base, "events", "events_landed", ["user_id", "ts", "event_type"]).where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    s = gap_sessions(ev, "user_id", "ts", 30, F.count(F.lit(1)).alias("n_events"),
                     F.count_if(F.col("event_type") == "purchase").alias("n_purchases"))
    return s.select("user_id", "session_start", "session_end", "n_events", "n_purchases")


FUNNEL_STATE = "first_view long, clicks array<long>, purchases array<long>"
FUNNEL_OUT = ("user_id long, first_view_at timestamp_ntz, first_click_at timestamp_ntz, "
              "first_purchase_at timestamp_ntz, stage string")


def _first_at_or_after(values: list, bound):
    if bound is None:
        return None
    later = [v for v in values if v >= bound]
    return min(later) if later else None


def _funnel_update(key, batches: Iterator[pd.DataFrame], state: GroupState
                   ) -> Iterator[pd.DataFrame]:
    """Fold a user's new events into (first view, candidate clicks, candidate purchases).

    Only clicks that can still become the first click are kept: once a first
    click C is known, later clicks can never replace it (the first view can
    only move earlier), so clicks after C are dropped; likewise purchases
    after the first purchase.  The result is independent of arrival order.
    """
    if state.exists:
        fv, clicks, buys = state.get
        clicks, buys = list(clicks or []), list(buys or [])
    else:
        fv, clicks, buys = None, [], []
    for pdf in batches:
        t = pdf["t"].astype("int64")
        kind = pdf["event_type"]
        views = t[kind == "view"]
        if len(views):
            m = int(views.min())
            fv = m if fv is None else min(fv, m)
        clicks.extend(int(x) for x in t[kind == "click"])
        buys.extend(int(x) for x in t[kind == "purchase"])
    fc = _first_at_or_after(clicks, fv)
    fp = _first_at_or_after(buys, fc)
    if fc is not None:
        clicks = sorted({c for c in clicks if c <= fc})
    if fp is not None:
        buys = sorted({b for b in buys if b <= fp})
    state.update((fv, clicks, buys))
    stage = "purchase" if fp is not None else "click" if fc is not None else (
        "view" if fv is not None else "none")

    def ts(v):
        return None if v is None else pd.Timestamp(v, unit="us")
    yield pd.DataFrame({"user_id": [key[0]], "first_view_at": [ts(fv)],
                        "first_click_at": [ts(fc)], "first_purchase_at": [ts(fp)],
                        "stage": [stage]})


def user_funnel_stream(spark: SparkSession, base: str) -> DataFrame:
    """Per-user funnel (view, then click, then purchase) kept as streaming state."""
    out, ck = job_paths(spark, base, "user_funnel")
    ev = read_stream(spark, base, "events").where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    rows = ev.select("user_id", "event_type", epoch_micros("ts").alias("t"))
    funnel = rows.groupBy("user_id").applyInPandasWithState(
        _funnel_update, FUNNEL_OUT, FUNNEL_STATE, "Update", GroupStateTimeout.NoTimeout)
    run_batches(funnel, out, ck)
    return latest_by_key(spark, out, ["user_id"], FUNNEL_OUT).select(
        "user_id", "first_view_at", "first_click_at", "first_purchase_at", "stage")


# ---------------------------------------------------------------- payments

RAW_DDL = ("payment_id long, event_time timestamp_ntz, received_at timestamp_ntz, "
           "account_id long, merchant_id long, amount_minor long, currency string, "
           "status string, channel string")


def _normalised(p: DataFrame, spark: SparkSession, base: str) -> DataFrame:
    """Codes normalised as in batch ingestion, with ``_ok``: the row passes validation."""
    cur = known_currencies(spark, base).withColumn("_known", F.lit(True))
    codes = [F.upper(_clean_code("currency")).alias("currency"),
             F.lower(_clean_code("status")).alias("status")]
    if "channel" in p.columns:
        codes.append(F.lower(_clean_code("channel")).alias("channel"))
    norm = p.select(*[c for c in p.columns if c not in ("currency", "status", "channel")],
                    *codes)
    j = norm.join(cur, on="currency", how="left")
    ok = (F.col("amount_minor").isNotNull() & (F.col("amount_minor") > 0)
          & F.col("_known").isNotNull() & F.col("status").isin(*VALID_STATUSES))
    return j.withColumn("_ok", F.coalesce(ok, F.lit(False))).drop("_known")


def first_delivery_stream(p: DataFrame) -> DataFrame:
    """Payments first seen in the current micro-batch, each from its earliest delivery.

    A streaming aggregation keyed by payment_id keeps, in the JVM state
    store, the earliest delivery (``min_by`` on received_at) and the first and
    last time of the micro-batches that had the payment
    (``current_timestamp`` is fixed per micro-batch and recorded in the
    offset log, so a replayed batch sees the same value).  A payment passes
    only while both are the same, so it leaves exactly once, however late its
    redeliveries come and even if the clock is set back.  Files arrive in
    delivery order, so the earliest delivery is in the first batch that
    sees the payment.  Run in update mode.
    """
    rest = [c for c in p.columns if c != "payment_id"]
    agg = p.withColumn("_now", F.current_timestamp()).groupBy("payment_id").agg(
        F.min_by(F.struct(*rest), F.col("received_at")).alias("_d"),
        F.min("_now").alias("_first"), F.max("_now").alias("_last"))
    return agg.where(F.col("_first") == F.col("_last")).select(
        "payment_id", *[F.col(f"_d.{c}").alias(c) for c in rest])


DEDUP_OUT = ("payment_id long, event_time timestamp_ntz, received_at timestamp_ntz, "
             "account_id long, merchant_id long, amount_minor long, currency string, "
             "status string")


def stream_payment_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Emit each payment once, from its earliest delivery, however late redeliveries come.

    Seen payments are kept as streaming state in the checkpoint, so a
    redelivery days later is still suppressed; each micro-batch's new
    payments land under its batch id, so a restart neither re-emits nor
    loses rows.
    """
    out, ck = job_paths(spark, base, "payment_dedup")
    p = read_stream(spark, base, "payments").select(
        "payment_id", "event_time", "received_at", "account_id", "merchant_id",
        "amount_minor", "currency", "status")
    run_batches(first_delivery_stream(p), out, ck)
    return read_log(spark, out, DEDUP_OUT).drop("batch")


HOURLY_KEYS = ["merchant_id", "currency", "window_start"]
HOURLY_OUT = ("merchant_id long, currency string, window_start timestamp_ntz, "
              "window_end timestamp_ntz, n_payments long, amount_minor_sum long")


def stream_merchant_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Approved volume per merchant, currency and event-time hour, kept current as rows arrive.

    Each payment enters once, from its earliest delivery, in the micro-batch
    that first sees it.  Every micro-batch validates its new payments and
    lands their hourly counts and sums as a delta under its batch id
    (replacing it if the batch is replayed); the table is the sum of the
    deltas per hour.  No watermark: a payment days late still counts in its
    hour.
    """
    out, ck = job_paths(spark, base, "merchant_hourly")
    raw = read_stream(spark, base, "payments").select(
        *[c.split()[0] for c in RAW_DDL.split(", ")])

    def hourly(batch: DataFrame, _: int) -> DataFrame:
        v = _normalised(batch, spark, base)
        ok = v.where(F.col("_ok") & (F.col("status") == "approved"))
        hour = F.date_trunc("hour", F.col("event_time"))
        return ok.groupBy("merchant_id", "currency", hour.alias("window_start")).agg(
            F.count(F.lit(1)).alias("n_payments"),
            F.sum("amount_minor").alias("amount_minor_sum"))

    run_batches(first_delivery_stream(raw), out, ck, transform=hourly)
    deltas = read_log(spark, out, "merchant_id long, currency string, "
                      "window_start timestamp_ntz, n_payments long, amount_minor_sum long")
    return deltas.groupBy(*HOURLY_KEYS).agg(
        F.sum("n_payments").alias("n_payments"),
        F.sum("amount_minor_sum").alias("amount_minor_sum")).select(
        "merchant_id", "currency", "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "n_payments", "amount_minor_sum")


CAPTURE_OUT = ("payment_id long, settlement_id long, event_time timestamp_ntz, "
               "settled_at timestamp_ntz, amount_minor long, captured_minor long")


def stream_capture_join(spark: SparkSession, base: str) -> DataFrame:
    """Approved payments joined to their capture lines settled within seven days.

    Both feeds are read as one stream of rows whose sides pair up in whatever
    order they arrive.  Every delivery of a payment is paired; the result takes
    the pairs of the payment's earliest delivery, if that one is valid and
    approved.  A later delivery gives no pair, also where the earliest has none.
    """
    out, ck = job_paths(spark, base, "capture_join")
    raw = read_stream(spark, base, "payments").select(
        "payment_id", "event_time", "received_at", "amount_minor", "currency", "status")
    payments = _normalised(raw, spark, base).select(
        "payment_id", F.lit(None).cast("bigint").alias("settlement_id"), "amount_minor",
        F.col("event_time").alias("at"), "received_at",
        (F.col("_ok") & (F.col("status") == "approved")).alias("approved"),
        F.to_date("event_time").alias("day"))
    lines = read_stream(spark, base, "settlements").where(F.col("kind") == "capture").select(
        "payment_id", "settlement_id", "amount_minor", F.col("settled_at").alias("at"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.lit(None).cast("boolean").alias("approved"), F.to_date("settled_at").alias("day"))

    def pairs(left: DataFrame, right: DataFrame) -> DataFrame:
        pay = left.where(F.col("settlement_id").isNull()).select(
            "payment_id", F.col("at").alias("event_time"), "received_at", "approved", "amount_minor")
        cap = right.where(F.col("settlement_id").isNotNull()).select(
            "payment_id", "settlement_id", F.col("at").alias("settled_at"),
            F.col("amount_minor").alias("captured_minor"))
        return pay.join(cap, "payment_id").where(
            "settled_at between event_time and event_time + interval 7 days")

    run_pairs(payments.unionByName(lines), out, ck, 7, pairs)
    log = read_log(spark, out, CAPTURE_OUT + ", received_at timestamp_ntz, approved boolean")
    first = (landed_rows(spark, out, payments.schema).where("settlement_id is null")
             .groupBy("payment_id").agg(F.min("received_at").alias("received_at")))
    return (log.where("approved").join(first, ["payment_id", "received_at"])
            .dropDuplicates(["payment_id", "settlement_id"])
            .select(*(c.split()[0] for c in CAPTURE_OUT.split(", "))))


def account_payment_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Payer sessions (30-minute gap in event time) over the payment stream landed once.

    The stream lands deliveries exactly once; sessions are then cut from the
    earliest delivery of each payment, which gives the same final result
    whatever order the deliveries arrive in.
    """
    p = first_deliveries(_land(spark, base, "payments", "payments_landed", [
        "payment_id", "received_at", "account_id", "merchant_id", "event_time"]))
    p = p.where(F.col("account_id").isNotNull())
    s = gap_sessions(p, "account_id", "event_time", 30,
                     F.count(F.lit(1)).alias("n_payments"),
                     F.count_distinct("merchant_id").alias("n_merchants"))
    return s.select("account_id", "session_start", "session_end", "n_payments", "n_merchants")


LIFECYCLE_OUT = ("payment_id long, state string, n_lines long, captured_minor long, "
                 "refunded_minor long, last_event_at timestamp_ntz, live boolean")


def lifecycle_state(captured: F.Column, refunded: F.Column, charged: F.Column) -> F.Column:
    """Lifecycle state from line totals: the first rule that holds wins."""
    return (F.when(charged, "charged_back")
            .when((captured > 0) & (refunded >= captured), "refunded")
            .when(refunded > 0, "partially_refunded")
            .when(captured > 0, "captured")
            .otherwise("authorized"))


def payment_lifecycle_state(spark: SparkSession, base: str) -> DataFrame:
    """Each approved payment's lifecycle state from the payment and settlement streams.

    Deliveries and settlement lines (repeated lines dropped by settlement_id
    in keyed state) are unioned into one stream and aggregated per
    payment_id in the JVM state store.  The payment is judged by its
    earliest delivery (``min_by`` on received_at), and line totals are
    sums, so arrival order does not matter.  Every micro-batch writes the
    payments whose state changed to the change log; ``live`` is false while
    no approved earliest delivery is known, which also withdraws a payment
    if an earlier, failing delivery turns up late.
    """
    out, ck = job_paths(spark, base, "payment_lifecycle")
    raw = read_stream(spark, base, "payments").select(
        *[c.split()[0] for c in RAW_DDL.split(", ")])
    nul = F.lit(None)
    pay = _normalised(raw, spark, base).select(
        "payment_id", "received_at",
        F.struct((F.col("_ok") & (F.col("status") == "approved")).alias("approved"),
                 F.col("event_time").alias("event_time")).alias("verdict"),
        nul.cast("string").alias("kind"), nul.cast("bigint").alias("amount_minor"),
        nul.cast("timestamp_ntz").alias("settled_at"))
    lines = (read_stream(spark, base, "settlements").dropDuplicates(["settlement_id"])
             .select("payment_id", nul.cast("timestamp_ntz").alias("received_at"),
                     nul.cast("struct<approved:boolean,event_time:timestamp_ntz>").alias(
                         "verdict"),
                     "kind", "amount_minor", "settled_at"))

    def kind_sum(kind: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("amount_minor"))),
                          F.lit(0)).cast("bigint")

    agg = pay.unionByName(lines).groupBy("payment_id").agg(
        F.min_by("verdict", F.col("received_at")).alias("v"),
        F.count("kind").alias("n_lines"),
        kind_sum("capture").alias("captured_minor"),
        kind_sum("refund").alias("refunded_minor"),
        F.max(F.col("kind") == "chargeback").alias("_cb"),
        F.max("settled_at").alias("_last_line"))
    live = F.coalesce(F.col("v.approved"), F.lit(False))
    states = agg.select(
        "payment_id",
        lifecycle_state(F.col("captured_minor"), F.col("refunded_minor"),
                        F.coalesce(F.col("_cb"), F.lit(False))).alias("state"),
        "n_lines", "captured_minor", "refunded_minor",
        F.greatest(F.col("v.event_time"), F.col("_last_line")).alias("last_event_at"),
        live.alias("live"))
    run_batches(states, out, ck)
    return latest_by_key(spark, out, ["payment_id"], LIFECYCLE_OUT).where(
        F.col("live")).select(
        "payment_id", "state", "n_lines", "captured_minor", "refunded_minor", "last_event_at")


LATE_OUT = "window_start timestamp_ntz, window_end timestamp_ntz, n_rows long"


def stream_late_counts(spark: SparkSession, base: str, delay: str = "1 hour") -> DataFrame:
    """Hourly payment counts that drop rows arriving too late.

    A window is final once the latest event time of earlier micro-batches, less
    ``delay``, has passed its end; rows that come for it afterwards are
    dropped.  That bounds the state to the open windows.  Windows still open
    at the end of the feed aren't returned yet.
    """
    out, ck = job_paths(spark, base, "late_counts")
    rows = read_stream(spark, base, "payments").select(F.col("event_time").cast("timestamp").alias("t"))
    counts = rows.withWatermark("t", delay).groupBy(F.window("t", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    run_batches(counts.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                              F.col("w.end").cast("timestamp_ntz").alias("window_end"), "n_rows"),
                out, ck, "append")
    return read_log(spark, out, LATE_OUT).drop("batch")


# Reference SQL (DuckDB dialect) stating what the windowed and joined
# streams return once all input is processed; the tests compare.

EVENT_TYPE_TUMBLING_SQL = """
SELECT date_trunc('hour', ts) AS window_start,
       date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       event_type, count(*) AS n_events, sum(value) AS value_sum
FROM events WHERE ts IS NOT NULL GROUP BY ALL
"""

EVENT_TYPE_SLIDING_SQL = """
WITH e AS (SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS q, event_type, value
           FROM events WHERE ts IS NOT NULL),
w AS (SELECT q - k * INTERVAL 15 MINUTE AS window_start, event_type, value
      FROM e CROSS JOIN (VALUES (0), (1), (2), (3)) t(k))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, event_type,
       count(*) AS n_events, sum(value) AS value_sum
FROM w GROUP BY ALL
"""

CLICKS_TO_PURCHASES_SQL = """
SELECT c.event_id AS click_event_id, p.event_id AS purchase_event_id, c.user_id,
       c.ts AS click_ts, p.ts AS purchase_ts
FROM events c JOIN events p
  ON p.user_id = c.user_id AND p.ts >= c.ts AND p.ts <= c.ts + INTERVAL 1 HOUR
WHERE c.event_type = 'click' AND p.event_type = 'purchase'
"""

STREAM_PAYMENT_DEDUP_SQL = """
SELECT payment_id, event_time, received_at, account_id, merchant_id, amount_minor, currency,
       status
FROM payments
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
"""

STREAM_MERCHANT_HOURLY_SQL = "WITH " + VALIDATED_CTE + """
SELECT merchant_id, currency, date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS n_payments, sum(amount_minor) AS amount_minor_sum
FROM clean WHERE status = 'approved' GROUP BY ALL
"""

STREAM_CAPTURE_JOIN_SQL = "WITH " + VALIDATED_CTE + """
SELECT c.payment_id, l.settlement_id, c.event_time, l.settled_at, c.amount_minor,
       l.amount_minor AS captured_minor
FROM clean c JOIN lines l USING (payment_id)
WHERE c.status = 'approved' AND l.kind = 'capture'
  AND l.settled_at >= c.event_time AND l.settled_at <= c.event_time + INTERVAL 7 DAY
"""

PAYMENT_LIFECYCLE_STATE_SQL = "WITH " + VALIDATED_CTE + """,
agg AS (SELECT payment_id, count(*) AS n_lines,
               coalesce(sum(amount_minor) FILTER (WHERE kind = 'capture'), 0) AS cap,
               coalesce(sum(amount_minor) FILTER (WHERE kind = 'refund'), 0) AS ref,
               bool_or(kind = 'chargeback') AS cb, max(settled_at) AS last_settled
        FROM lines GROUP BY payment_id)
SELECT c.payment_id,
       CASE WHEN coalesce(cb, false) THEN 'charged_back'
            WHEN cap > 0 AND ref >= cap THEN 'refunded'
            WHEN ref > 0 THEN 'partially_refunded'
            WHEN cap > 0 THEN 'captured' ELSE 'authorized' END AS state,
       coalesce(n_lines, 0) AS n_lines, CAST(coalesce(cap, 0) AS BIGINT) AS captured_minor,
       CAST(coalesce(ref, 0) AS BIGINT) AS refunded_minor,
       greatest(c.event_time, coalesce(last_settled, c.event_time)) AS last_event_at
FROM clean c LEFT JOIN agg USING (payment_id)
WHERE c.status = 'approved'
"""

ACCOUNT_PAYMENT_SESSIONS_SQL = """
WITH f AS (SELECT account_id, merchant_id, event_time FROM payments
           QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1),
e AS (SELECT * FROM f WHERE account_id IS NOT NULL),
g AS (SELECT *, CASE WHEN event_time < lag(event_time) OVER (PARTITION BY account_id
                                                             ORDER BY event_time)
                          + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS brk FROM e),
s AS (SELECT *, sum(brk) OVER (PARTITION BY account_id ORDER BY event_time
                               ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT account_id, min(event_time) AS session_start,
       max(event_time) + INTERVAL 30 MINUTE AS session_end, count(*) AS n_payments,
       count(DISTINCT merchant_id) AS n_merchants
FROM s GROUP BY account_id, sid
"""
