"""Checks for queries whose result has no single exact SQL statement.

Nearest neighbours and device clusters are compared with brute force;
approximate aggregates with their stated error bounds; the incremental
merge with batch ingestion; Python functions with their built-in twins.
"""

from __future__ import annotations

import json
import math
import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sparkfold.plans import accounts, events, graph, payments, pyfuncs
from sparkfold.streaming import jobs, runner
from tests.conftest import ODD, SMALL, assert_same_rows, duck


def _fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="case-", dir="/tmp")


def _write_embeddings(base: str, rows: list[tuple]) -> None:
    table = pa.table({
        "vec_id": pa.array([r[0] for r in rows], pa.int64()),
        "embedding": pa.array([r[1] for r in rows], pa.list_(pa.float32())),
        "label": pa.array([0] * len(rows), pa.int32()),
    })
    pq.write_table(table, os.path.join(base, "embeddings.parquet"))


def _brute_knn(rows: list[tuple], k: int = 10) -> list[tuple]:
    usable = {}
    for vid, emb in rows:
        if emb is None or len(emb) == 0:
            continue
        a = np.asarray([np.nan if x is None else x for x in emb], dtype=np.float32)
        if np.isnan(a).any() or not a.any():
            continue
        a = a.astype(np.float64)
        usable[vid] = a / np.linalg.norm(a)
    out = []
    for vid, u in usable.items():
        cands = [(float(u @ w), nid) for nid, w in usable.items()
                 if nid != vid and len(w) == len(u)]
        cands.sort(key=lambda t: (-t[0], t[1]))
        out += [(vid, r + 1, nid, cos) for r, (cos, nid) in enumerate(cands[:k])]
    return out


def _strict_json(text):
    def bad_constant(name):
        raise ValueError(name)
    try:
        return json.loads(text, parse_constant=bad_constant)
    except (TypeError, ValueError):
        return None


@pytest.mark.parametrize("base", [SMALL, ODD], ids=["small", "odd"])
def test_device_clusters_equal_union_find(spark, base):
    rows = duck(base).execute(
        "SELECT account_id, payload FROM payments WHERE account_id IS NOT NULL").fetchall()
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for acct, payload in rows:
        doc = _strict_json(payload) if payload else None
        dev = doc.get("device") if isinstance(doc, dict) else None
        fp = dev.get("fp") if isinstance(dev, dict) else None
        if isinstance(fp, str):
            ra, rb = find(("a", acct)), find(("f", fp))
            if ra != rb:
                parent[ra] = rb
    groups: dict = {}
    for node in list(parent):
        if node[0] == "a":
            groups.setdefault(find(node), []).append(node[1])
    expected = [(a, min(g), len(g)) for g in groups.values() if len(g) >= 2 for a in g]
    actual = graph.account_device_clusters(spark, base).collect()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("base", [SMALL, ODD], ids=["small", "odd"])
def test_approx_distinct_accounts_within_bound(spark, base):
    exact = dict(duck(base).execute(
        "SELECT merchant_id, count(DISTINCT account_id) FROM payments GROUP BY 1").fetchall())
    rows = payments.approx_distinct_accounts(spark, base).collect()
    assert {r.merchant_id for r in rows} == set(exact)
    for r in rows:
        assert abs(r.accounts_est - exact[r.merchant_id]) <= math.ceil(
            0.05 * exact[r.merchant_id])


@pytest.mark.parametrize("base", [SMALL, ODD], ids=["small", "odd"])
def test_approx_amount_quantiles_rank_bound(spark, base):
    sql = ("WITH " + payments.VALIDATED_CTE +
           "SELECT currency, amount_minor FROM clean WHERE status = 'approved'")
    amounts: dict[str, list[int]] = {}
    for cur, amt in duck(base).execute(sql).fetchall():
        amounts.setdefault(cur, []).append(amt)
    rows = payments.approx_amount_quantiles(spark, base).collect()
    assert {r.currency for r in rows} == set(amounts)
    for r in rows:
        vals = np.sort(np.asarray(amounts[r.currency]))
        n = len(vals)
        assert r.n_payments == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = int(np.searchsorted(vals, est, "left")) + 1
            hi = int(np.searchsorted(vals, est, "right"))
            assert lo <= hi, "estimate must be a value of the group"
            best = min(abs(rank - q * n) for rank in (lo, hi, min(max(round(q * n), lo), hi)))
            # Below 50 payments no integer rank may lie within 0.01 * n of
            # q * n; then the estimate must hold the nearest achievable rank.
            achievable = abs(min(max(round(q * n), 1), n) - q * n)
            assert best <= max(0.01 * n, achievable) + 1e-9


@pytest.mark.parametrize("base", [SMALL, ODD], ids=["small", "odd"])
def test_python_functions_equal_builtins(spark, base):
    rows = pyfuncs.python_functions(spark, base).collect()
    assert {r.function for r in rows} == {"scalar_discounted_price", "grouped_user_totals",
                                          "table_json_pairs"}
    for r in rows:
        assert r.n_rows > 0 and r.n_mismatch == 0, r


def _subset_base(days: int) -> str:
    """A copy of the small tables whose payment feed stops after ``days`` arrival dates."""
    base = _fresh_dir()
    con = duck(SMALL)
    con.execute(f"""COPY (SELECT * FROM payments WHERE CAST(received_at AS DATE) <
                     (SELECT min(CAST(received_at AS DATE)) FROM payments) + {days})
                    TO '{base}/payments.parquet' (FORMAT parquet)""")
    con.execute(f"COPY (SELECT * FROM fx_rates) TO '{base}/fx_rates.parquet' (FORMAT parquet)")
    return base


def test_incremental_merge_day_by_day_equals_batch_ingestion(spark):
    base = _subset_base(5)
    merged = payments.payments_incremental_merge(spark, base, batches_per_merge=1).collect()
    expected = duck(base).execute(payments.PAYMENTS_CLEAN_SQL).fetchall()
    assert_same_rows(merged, expected)
    again = payments.payments_incremental_merge(spark, base, batches_per_merge=1).collect()
    assert_same_rows(again, expected)


def test_incremental_merge_applies_redelivered_batch_once(spark):
    base = _subset_base(3)
    raw = spark.read.parquet(os.path.join(base, "payments.parquet"))
    table = os.path.join(_fresh_dir(), "clean")
    quarantine = os.path.join(_fresh_dir(), "rejects")
    payments.apply_arrival_batch(spark, base, raw, table, quarantine)
    payments.apply_arrival_batch(spark, base, raw, table, quarantine)
    expected = duck(base).execute(payments.PAYMENTS_CLEAN_SQL).fetchall()
    got = spark.read.parquet(table).select(*payments.CLEAN_COLS).collect()
    assert_same_rows(got, expected)
    n_rejects = duck(base).execute(
        "WITH " + payments.VALIDATED_CTE + "SELECT count(*) FROM validated "
        "WHERE reason IS NOT NULL").fetchone()[0]
    assert spark.read.parquet(quarantine).count() == n_rejects


def test_name_key_ignores_case_padding_spacing_and_accent_form(spark):
    # Made-up merchant names written in several equivalent ways.
    names = ["Café Bar", "  CAFÉ\tbar ", "café  BAR", "Cafe Bar"]
    df = spark.createDataFrame(pd.DataFrame({"name": names}))
    keys = [r[0] for r in df.select(accounts.name_key("name")).collect()]
    assert keys[:3] == ["café bar"] * 3
    assert keys[3] == "cafe bar"


@pytest.mark.parametrize("base", [SMALL, ODD], ids=["small", "odd"])
def test_events_dedup_keeps_earliest_ts(spark, base):
    rows = jobs.events_dedup_stream(spark, base).collect()
    expected = duck(base).execute(
        "SELECT event_id, min(ts) FROM events GROUP BY event_id").fetchall()
    assert_same_rows([(r.event_id, r.ts) for r in rows], expected)
    batch = events.events_dedup(spark, base).select("event_id", "ts").collect()
    assert_same_rows(batch, expected)


def _brute_sessions(rows, gap):
    out = []
    by_user: dict = {}
    for u, t, kind in rows:
        by_user.setdefault(u, []).append((t, kind))
    for u, evs in by_user.items():
        evs.sort()
        cur = None
        for t, kind in evs:
            if cur is None or t >= cur[2] + gap:
                if cur:
                    out.append(cur)
                cur = [u, t, t, 0, 0]
            cur[2] = t
            cur[3] += 1
            cur[4] += kind == "purchase"
        out.append(cur)
    return [(u, s, e + gap, n, p) for u, s, e, n, p in out]


def test_gap_sessions_equal_brute_force_with_ties_and_hot_key(spark):
    import datetime as dt
    rng = np.random.default_rng(11)
    t0 = dt.datetime(2026, 3, 1, 23, 40)
    gap = dt.timedelta(minutes=30)
    # Made-up events: user 1 holds most rows and spans several days.
    rows = []
    for i in range(3000):
        step = dt.timedelta(seconds=int(rng.integers(1, 3000)))
        t0 = t0 + step
        rows.append((1, t0, "purchase" if i % 7 == 0 else "view"))
    base = dt.datetime(2026, 3, 2, 0, 0)
    rows += [(2, base, "view"), (2, base, "purchase"), (2, base + gap, "view"),   # exact gap
             (2, base + gap, "view"), (2, base + 2 * gap - dt.timedelta(microseconds=1), "x"),
             (3, base - dt.timedelta(minutes=10), "view"), (3, base + dt.timedelta(minutes=5),
                                                             "purchase")]
    df = spark.createDataFrame(rows, "user_id long, ts timestamp_ntz, event_type string")
    got = events.gap_sessions(
        df, "user_id", "ts", 30, F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("event_type") == "purchase").alias("n_purchases")).select(
        "user_id", "session_start", "session_end", "n_events", "n_purchases").collect()
    assert_same_rows(got, _brute_sessions(rows, gap))



def test_customer_ranking_with_hot_customer_ties_and_odd_prices(spark):
    from sparkfold.plans import orders
    rng = np.random.default_rng(5)
    # Made-up orders: customer 7 holds most rows; prices repeat and include
    # NaN, null, zero and negative values.
    prices = list(np.round(rng.lognormal(10, 2, 2000), 2))
    prices[:40] = [123.45] * 40
    prices[40:45] = [float("nan"), None, 0.0, -5.0, None]
    rows = [(i, 7 if i % 10 else int(rng.integers(1, 30)), p) for i, p in enumerate(prices)]
    rows += [(5000, None, 10.0), (5001, None, 10.0)]
    base = _fresh_dir()
    table = pa.table({
        "o_orderkey": pa.array([r[0] for r in rows], pa.int64()),
        "o_custkey": pa.array([r[1] for r in rows], pa.int64()),
        "o_orderstatus": pa.array(["O"] * len(rows)),
        "o_totalprice": pa.array([r[2] for r in rows], pa.float64()),
        "o_orderdate": pa.array([None] * len(rows), pa.timestamp("us")),
        "o_orderpriority": pa.array(["1-URGENT"] * len(rows)),
    })
    pq.write_table(table, os.path.join(base, "orders.parquet"))
    got = orders.orders_rank_per_customer(spark, base).collect()
    expected = duck(base).execute(orders.ORDERS_RANK_PER_CUSTOMER_SQL).fetchall()
    assert_same_rows(got, expected)


def test_stream_dedup_suppresses_redeliveries_in_later_batches(spark, monkeypatch):
    monkeypatch.setattr(runner, "BATCH_LIMIT", {"maxFilesPerTrigger": 1})
    # Made-up feed in three files (one micro-batch each): the second file
    # redelivers payments of the first, the third redelivers both.
    base = _fresh_dir()
    feed = os.path.join(base, "payments.parquet")
    os.makedirs(feed)
    pay = duck(SMALL).execute(
        "SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id "
        "ORDER BY received_at) = 1 ORDER BY payment_id LIMIT 320").to_arrow_table()
    first, second, fresh = pay.slice(0, 150), pay.slice(150, 150), pay.slice(300, 20)

    def later(t, minutes):
        shifted = pc.add(t.column("received_at"),
                                 pa.scalar(minutes * 60_000_000, pa.duration("us")))
        return t.set_column(t.schema.get_field_index("received_at"), "received_at",
                            shifted.cast(pa.timestamp("us")))

    parts = [first, pa.concat_tables([later(first, 5), second]),
             pa.concat_tables([later(first, 60), later(second, 60)])]
    for i, part in enumerate(parts):
        pq.write_table(part, os.path.join(feed, f"part-{i}.parquet"))
        os.utime(os.path.join(feed, f"part-{i}.parquet"), (1_700_000_000 + i,) * 2)
    got = jobs.stream_payment_dedup(spark, base).collect()
    out, _ = jobs.job_paths(spark, base, "payment_dedup")
    assert len([d for d in os.listdir(out) if d.startswith("batch=")]) == 3
    cols = ("payment_id", "event_time", "received_at", "account_id", "merchant_id",
            "amount_minor", "currency", "status")
    expected = [tuple(r[c] for c in cols) for r in pay.slice(0, 300).to_pylist()]
    assert_same_rows(got, expected)
    # A restart after more input: only the new payments are added.
    pq.write_table(pa.concat_tables([later(first, 90), fresh]),
                   os.path.join(feed, "part-3.parquet"))
    os.utime(os.path.join(feed, "part-3.parquet"), (1_700_000_003,) * 2)
    again = jobs.stream_payment_dedup(spark, base).collect()
    assert_same_rows(again, [tuple(r[c] for c in cols) for r in pay.to_pylist()])


def _shuffled_bytes(spark, make) -> int:
    """Bytes that the shuffles of the frame ``make`` returns deal out."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        frame = make()
        frame.collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    todo, total = [frame._jdf.queryExecution().executedPlan()], 0
    while todo:
        node = todo.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("dataSize").value()
        todo += [node.children().apply(i) for i in range(node.children().size())]
    return total


def test_merchants_with_few_accounts_take_little_memory(spark):
    base = _fresh_dir()
    pq.write_table(pa.table({"merchant_id": range(2000), "account_id": [None, *range(1999)]}), os.path.join(base, "payments.parquet"))
    found = {}

    def run():
        found["rows"] = payments.approx_distinct_accounts(spark, base)
        return found["rows"]
    assert _shuffled_bytes(spark, run) < 2000 * 500
    assert {tuple(r) for r in found["rows"].collect()} == {(i, 1, int(i > 0)) for i in range(2000)}
