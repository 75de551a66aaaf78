"""Batch analytics over the user event log.

Per-user time logic (interval and as-of joins, trailing windows, sessions)
is bucketed by time so that one very active user is spread over many tasks
instead of landing whole in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold.functions.time import epoch_micros, seconds_between, time_bucket
from sparkfold.operators.joins import asof_join, band_join
from sparkfold.sources.tables import read_table

EVENT_TYPES = ["click", "error", "purchase", "signup", "view"]
HOUR = 3600


def event_counts_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Per user, one count column per known event type plus the total.

    Written as conditional counts in a single aggregate (what a pivot with
    explicit values compiles to), so it is one partial-then-final aggregation.
    """
    ev = read_table(spark, base, "events").select("user_id", "event_type")
    counts = [F.count_if(F.col("event_type") == t).alias(t) for t in EVENT_TYPES]
    return ev.groupBy("user_id").agg(*counts, F.count(F.lit(1)).alias("n_total"))


def event_counts_unpivot(spark: SparkSession, base: str) -> DataFrame:
    """Long form of :func:`event_counts_pivot`: one row per user and event type."""
    wide = event_counts_pivot(spark, base)
    return wide.unpivot("user_id", EVENT_TYPES, "event_type", "n_events")


def _timed_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "events").where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull())


def signup_followups(spark: SparkSession, base: str) -> DataFrame:
    """Every event of a user within the hour after each of their signups (interval join)."""
    ev = _timed_events(spark, base)
    anchors = ev.where(F.col("event_type") == "signup").select(
        F.col("event_id").alias("signup_event_id"), "user_id", F.col("ts").alias("anchor_ts"))
    follow = ev.select("event_id", "user_id", "event_type", "ts")
    pairs = band_join(anchors, follow, ["user_id"], "anchor_ts", "ts", 0, HOUR,
                      lower_inclusive=False, upper_inclusive=True)
    return pairs.select("signup_event_id", "event_id", "user_id", "event_type",
                        seconds_between("anchor_ts", "ts").alias("delay_seconds"))


def last_click_before_purchase(spark: SparkSession, base: str) -> DataFrame:
    """For each purchase, the same user's latest click at or before it (as-of join)."""
    ev = _timed_events(spark, base)
    purchases = ev.where(F.col("event_type") == "purchase").select(
        F.col("event_id").alias("purchase_event_id"), "user_id", F.col("ts").alias("purchase_ts"))
    clicks = ev.where(F.col("event_type") == "click")
    joined = asof_join(purchases, clicks, ["user_id"], "purchase_ts", "ts",
                       F.struct(F.col("event_id").alias("id"), F.col("ts").alias("ts")),
                       tie_order=[F.col("event_id")], match_col="click", bucket_seconds=86400)
    return joined.select(
        "purchase_event_id", "user_id", "purchase_ts",
        F.col("click.id").alias("click_event_id"), F.col("click.ts").alias("click_ts"),
        seconds_between(F.col("click.ts"), F.col("purchase_ts")).alias("gap_seconds"))


def trailing_hour_value(spark: SparkSession, base: str) -> DataFrame:
    """For each event, count and value sum of the same user's events in the closed trailing hour.

    Rows are partitioned by (user, hour bucket); each row is also copied into
    the next bucket as context, so a range frame of one hour inside a bucket
    sees every row it needs while no partition holds more than two hours of
    one user.
    """
    ev = _timed_events(spark, base).select("event_id", "user_id", "ts", "value")
    ev = ev.withColumn("_us", epoch_micros("ts")).withColumn("_b", time_bucket("ts", HOUR))
    rows = ev.withColumn("_target", F.lit(True)).unionByName(
        ev.withColumn("_b", F.col("_b") + 1).withColumn("_target", F.lit(False)))
    w = (Window.partitionBy("user_id", "_b").orderBy("_us")
         .rangeBetween(-HOUR * 1_000_000, 0))
    return (rows.withColumn("trailing_count", F.count(F.lit(1)).over(w))
            .withColumn("trailing_sum", F.sum("value").over(w))
            .where("_target")
            .select("event_id", "user_id", "ts", "trailing_count", "trailing_sum"))


def events_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One row per event_id, taken from its earliest-timestamped delivery."""
    ev = read_table(spark, base, "events")
    return dedup_events_frame(ev)


def dedup_events_frame(ev: DataFrame) -> DataFrame:
    """Collapse rows per event_id to the one with the smallest non-null ts."""
    cols = ["ts", "user_id", "event_type", "value", "props"]
    row = F.struct(*cols)
    best = F.coalesce(F.min_by(row, F.col("ts")), F.first(row))
    return ev.groupBy("event_id").agg(best.alias("_r")).select("event_id", *[
        F.col(f"_r.{c}").alias(c) for c in cols])


def event_props(spark: SparkSession, base: str) -> DataFrame:
    """Integer property ``k`` and the number of top-level keys of each event's JSON props."""
    from sparkfold.functions.json import json_int_member, json_object_size
    ev = read_table(spark, base, "events").select("event_id", "props")
    return ev.select("event_id", json_int_member("props", "k").alias("k"),
                     json_object_size("props").alias("n_keys"))


def gap_sessions(df: DataFrame, key: str, time_col: str, gap_minutes: int, *aggs) -> DataFrame:
    """Group rows of each key into inactivity-gap sessions.

    A row joins the open session when it comes less than ``gap_minutes``
    after the previous row of its key; the session ends ``gap_minutes``
    after its last row.  Returns key, session_start, session_end and the
    given aggregates (any aggregate expressions over the session's rows).

    Two-level, so a key holding a large share of the rows is spread over
    many tasks: previous-row gaps are found inside (key, hour) partitions,
    the first row of each hour looking back to the previous active hour
    through a window over one row per key and hour; session numbers are a
    running count of session starts, again per (key, hour) plus per-hour
    offsets.  The final grouping by (key, session) is an ordinary,
    map-side combined aggregation.
    """
    t = F.col(time_col)
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    d = df.withColumn("_blk", F.floor(epoch_micros(time_col) / F.lit(3_600_000_000)))
    w = Window.partitionBy(key, "_blk").orderBy(time_col)
    by_key = Window.partitionBy(key).orderBy("_blk")
    last_before = d.groupBy(key, "_blk").agg(F.max(time_col).alias("_last")).select(
        key, "_blk", F.lag("_last").over(by_key).alias("_prev_blk"))
    prev = F.coalesce(F.lag(time_col).over(w), F.col("_prev_blk"))
    flagged = d.join(last_before, [key, "_blk"]).withColumn(
        "_start", F.when(prev.isNull() | (t >= prev + gap), 1).otherwise(0))
    # A range frame counts rows sharing a timestamp together, so tied rows
    # get one session number whichever of them carries the start flag.
    flagged = flagged.withColumn(
        "_local", F.sum("_start").over(w.rangeBetween(Window.unboundedPreceding,
                                                      Window.currentRow)))
    starts = flagged.groupBy(key, "_blk").agg(F.sum("_start").alias("_n")).select(
        key, "_blk", F.coalesce(F.sum("_n").over(by_key.rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    numbered = flagged.join(starts, [key, "_blk"]).withColumn(
        "_sid", F.col("_offset") + F.col("_local"))
    out = numbered.groupBy(key, "_sid").agg(
        F.min(time_col).alias("session_start"), F.max(time_col).alias("_end"), *aggs)
    return out.withColumn("session_end", F.col("_end") + gap).drop("_sid", "_end")


def user_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Sessions of each user's events separated by 30 minutes of inactivity."""
    ev = _timed_events(spark, base).select("user_id", "ts", "event_type")
    s = gap_sessions(ev, "user_id", "ts", 30,
                     F.count(F.lit(1)).alias("n_events"),
                     F.count_if(F.col("event_type") == "purchase").alias("n_purchases"))
    return s.select("user_id", "session_start", "session_end", "n_events", "n_purchases")


def user_funnel_state(spark: SparkSession, base: str) -> DataFrame:
    """First view, then first click after it, then first purchase after that, per user."""
    ev = _timed_events(spark, base).select("user_id", "ts", "event_type")
    return funnel_frame(ev)


def funnel_frame(ev: DataFrame) -> DataFrame:
    """Funnel timestamps from (user_id, ts, event_type) rows; order-independent."""
    fv = ev.groupBy("user_id").agg(F.min(F.when(F.col("event_type") == "view", F.col("ts")))
                                   .alias("first_view_at"))
    clicks = ev.where(F.col("event_type") == "click").select("user_id", F.col("ts").alias("c"))
    buys = ev.where(F.col("event_type") == "purchase").select("user_id", F.col("ts").alias("p"))
    fc = (fv.join(clicks, "user_id", "left")
          .groupBy("user_id", "first_view_at")
          .agg(F.min(F.when(F.col("c") >= F.col("first_view_at"), F.col("c")))
               .alias("first_click_at")))
    fp = (fc.join(buys, "user_id", "left")
          .groupBy("user_id", "first_view_at", "first_click_at")
          .agg(F.min(F.when(F.col("p") >= F.col("first_click_at"), F.col("p")))
               .alias("first_purchase_at")))
    stage = (F.when(F.col("first_purchase_at").isNotNull(), "purchase")
             .when(F.col("first_click_at").isNotNull(), "click")
             .when(F.col("first_view_at").isNotNull(), "view").otherwise("none"))
    return fp.select("user_id", "first_view_at", "first_click_at", "first_purchase_at",
                     stage.alias("stage"))


# Reference SQL (DuckDB dialect) stating what each query above returns; the
# tests run it over the same tables and compare.

EVENT_COUNTS_PIVOT_SQL = """
SELECT user_id,
       count(*) FILTER (WHERE event_type = 'click') AS click,
       count(*) FILTER (WHERE event_type = 'error') AS error,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase,
       count(*) FILTER (WHERE event_type = 'signup') AS signup,
       count(*) FILTER (WHERE event_type = 'view') AS view,
       count(*) AS n_total
FROM events GROUP BY user_id
"""

EVENT_COUNTS_UNPIVOT_SQL = """
WITH p AS (""" + EVENT_COUNTS_PIVOT_SQL + """)
SELECT user_id, event_type, n_events
FROM (UNPIVOT (SELECT user_id, click, error, purchase, signup, view FROM p)
      ON click, error, purchase, signup, view INTO NAME event_type VALUE n_events)
"""

SIGNUP_FOLLOWUPS_SQL = """
SELECT a.event_id AS signup_event_id, e.event_id, e.user_id, e.event_type,
       (epoch_us(e.ts) - epoch_us(a.ts)) / 1e6 AS delay_seconds
FROM events a JOIN events e
  ON e.user_id = a.user_id AND e.ts > a.ts AND e.ts <= a.ts + INTERVAL 1 HOUR
WHERE a.event_type = 'signup'
"""

LAST_CLICK_BEFORE_PURCHASE_SQL = """
WITH p AS (SELECT row_number() OVER () AS rid, event_id, user_id, ts FROM events
           WHERE event_type = 'purchase' AND user_id IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT event_id, user_id, ts FROM events
      WHERE event_type = 'click' AND user_id IS NOT NULL AND ts IS NOT NULL),
best AS (SELECT p.rid, arg_max(c.event_id, (c.ts, c.event_id)) AS click_event_id,
                max(c.ts) AS click_ts
         FROM p JOIN c ON c.user_id = p.user_id AND c.ts <= p.ts GROUP BY p.rid)
SELECT p.event_id AS purchase_event_id, p.user_id, p.ts AS purchase_ts, best.click_event_id,
       best.click_ts, (epoch_us(p.ts) - epoch_us(best.click_ts)) / 1e6 AS gap_seconds
FROM p LEFT JOIN best USING (rid)
"""

TRAILING_HOUR_VALUE_SQL = """
SELECT event_id, user_id, ts, count(*) OVER w AS trailing_count, sum(value) OVER w AS trailing_sum
FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY ts
             RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW)
"""

EVENT_PROPS_SQL = """
WITH v AS (SELECT event_id, CASE WHEN json_valid(props) THEN props END AS j FROM events),
p AS (SELECT event_id, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS j FROM v)
SELECT event_id,
       CASE WHEN json_type(j, '$.k') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(j, '$.k') AS BIGINT) END AS k,
       CAST(len(json_keys(j)) AS INTEGER) AS n_keys
FROM p
"""

USER_SESSIONS_SQL = """
WITH e AS (SELECT user_id, ts, event_type FROM events
           WHERE user_id IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, CASE WHEN ts < lag(ts) OVER (PARTITION BY user_id ORDER BY ts)
                          + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS brk FROM e),
s AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY ts
                               ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS n_events, count(*) FILTER (WHERE event_type = 'purchase') AS n_purchases
FROM s GROUP BY user_id, sid
"""

USER_FUNNEL_STATE_SQL = """
WITH e AS (SELECT user_id, ts, event_type FROM events
           WHERE user_id IS NOT NULL AND ts IS NOT NULL),
u AS (SELECT DISTINCT user_id FROM e),
v AS (SELECT user_id, min(ts) AS fv FROM e WHERE event_type = 'view' GROUP BY user_id),
c AS (SELECT e.user_id, min(e.ts) AS fc FROM e JOIN v USING (user_id)
      WHERE e.event_type = 'click' AND e.ts >= v.fv GROUP BY e.user_id),
p AS (SELECT e.user_id, min(e.ts) AS fp FROM e JOIN c USING (user_id)
      WHERE e.event_type = 'purchase' AND e.ts >= c.fc GROUP BY e.user_id)
SELECT u.user_id, fv AS first_view_at, fc AS first_click_at, fp AS first_purchase_at,
       CASE WHEN fp IS NOT NULL THEN 'purchase' WHEN fc IS NOT NULL THEN 'click'
            WHEN fv IS NOT NULL THEN 'view' ELSE 'none' END AS stage
FROM u LEFT JOIN v USING (user_id) LEFT JOIN c USING (user_id) LEFT JOIN p USING (user_id)
"""
