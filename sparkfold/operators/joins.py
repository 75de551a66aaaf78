"""Join operators Spark does not have as a single primitive.

* :func:`asof_join` attaches to each left row the latest right row at or
  before it, per key, without a per-key window over the whole history.
* :func:`band_join` pairs rows whose times fall within a bounded band, through
  an equi-join on time buckets so that candidates stay bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfold.functions.time import epoch_micros, time_bucket


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    right_struct: Column,
    tie_order: Sequence[Column] = (),
    match_col: str = "match",
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Attach the latest right row with ``right_time <= left_time`` for the same ``by`` key.

    ``right_struct`` is a struct of right columns; each left row gets it (or
    null) as column ``match_col``.  Among right rows sharing the best time,
    the one last in ``tie_order`` wins.  Every left row is kept once.

    Plan: rows are partitioned by key *and* time bucket, so a hot key is
    spread over many tasks.  Inside a bucket a running ``last`` over the
    union of both sides finds the match.  Left rows with no match in their
    own bucket take the last right row of the latest earlier bucket, found by
    a window over the per-bucket summaries (one row per key and bucket).
    """
    by = list(by)
    tie_names = [f"_tie{i}" for i in range(len(tie_order))]
    r = right.where(F.col(right_time).isNotNull())
    for k in by:
        r = r.where(F.col(k).isNotNull())
    r = r.select(
        *[F.col(k) for k in by],
        F.col(right_time).alias("_t"),
        *[c.alias(n) for c, n in zip(tie_order, tie_names)],
        right_struct.alias("_r"),
    ).withColumn("_b", time_bucket("_t", bucket_seconds))

    l = left.withColumn("_t", F.col(left_time)).withColumn("_b", time_bucket("_t", bucket_seconds))
    both = l.withColumn("_side", F.lit(1)).unionByName(
        r.withColumn("_side", F.lit(0)), allowMissingColumns=True)

    order = [F.col("_t"), F.col("_side")] + [F.col(n) for n in tie_names]
    w = (Window.partitionBy(*by, "_b").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inbucket = (both.withColumn("_m", F.last("_r", ignorenulls=True).over(w))
                .where(F.col("_side") == 1).drop("_side", "_r"))

    # Last right row of each (key, bucket), then carried forward to later buckets.
    last_key = F.struct(F.col("_t"), *[F.col(n) for n in tie_names], F.col("_r"))
    per_bucket = r.groupBy(*by, "_b").agg(F.max(last_key).alias("_s")).select(
        *by, "_b", F.col("_s._r").alias("_r"), F.lit(1).alias("_side"))
    needed = inbucket.where(F.col("_m").isNull()).select(*by, "_b").distinct().withColumn(
        "_side", F.lit(0))
    wk = (Window.partitionBy(*by).orderBy("_b", "_side")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carry = (needed.unionByName(per_bucket, allowMissingColumns=True)
             .withColumn("_c", F.last("_r", ignorenulls=True).over(wk))
             .where(F.col("_side") == 0).select(*by, "_b", "_c"))

    out = inbucket.join(carry, on=[*by, "_b"], how="left")
    return out.withColumn(match_col, F.coalesce("_m", "_c")).drop("_m", "_c", "_t", "_b")


def band_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    lower_seconds: float,
    upper_seconds: float,
    lower_inclusive: bool = True,
    upper_inclusive: bool = True,
) -> DataFrame:
    """Join rows with the same ``by`` key whose times satisfy
    ``left_time + lower <= right_time <= left_time + upper``.

    Instead of comparing every pair of a key, the right side is keyed by a
    time bucket as wide as the band and each left row probes only the buckets
    its band overlaps, so a key with a long history costs no more than its
    neighbours within the band.  Inclusiveness of each bound is selectable.
    Output is the inner join, with every column of both sides (names must
    not clash, except ``by``, which is kept once).
    """
    by = list(by)
    width = max(int(upper_seconds - lower_seconds), 1)
    micros = 1_000_000
    r = right.withColumn("_rb", time_bucket(right_time, width))
    lt = epoch_micros(left_time)
    lo_b = F.floor((lt + F.lit(int(lower_seconds * micros))) / F.lit(width * micros))
    hi_b = F.floor((lt + F.lit(int(upper_seconds * micros))) / F.lit(width * micros))
    l = left.withColumn("_lb", F.explode(F.sequence(lo_b, hi_b)))
    delta = epoch_micros(F.col(right_time)) - lt
    lo_ok = delta >= F.lit(int(lower_seconds * micros)) if lower_inclusive else delta > F.lit(
        int(lower_seconds * micros))
    hi_ok = delta <= F.lit(int(upper_seconds * micros)) if upper_inclusive else delta < F.lit(
        int(upper_seconds * micros))
    cond = [l[k] == r[k] for k in by] + [l["_lb"] == r["_rb"]]
    joined = l.join(r, on=cond, how="inner").where(lo_ok & hi_ok)
    return joined.drop(*[r[k] for k in by]).drop("_lb", "_rb")
