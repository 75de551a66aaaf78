"""Reports over settlement lines: reference SQL, plain loops and reruns."""

from __future__ import annotations

import random
import shutil
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sparkfold.plans import payments, settlements
from tests.conftest import ODD, SMALL, assert_same_rows, duck

CASES = [
    (settlements.merchant_payouts, settlements.MERCHANT_PAYOUTS_SQL),
    (settlements.refund_latency, settlements.REFUND_LATENCY_SQL),
    (settlements.fx_exposure, settlements.FX_EXPOSURE_SQL),
    (settlements.merchant_fee_revenue, settlements.MERCHANT_FEE_REVENUE_SQL),
    (settlements.settlement_batch_audit, settlements.SETTLEMENT_BATCH_AUDIT_SQL),
]


@pytest.mark.parametrize("base", [SMALL, ODD], ids=["small", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, base, query, sql):
    assert_same_rows(query(spark, base).collect(), duck(base).execute(sql).fetchall())


def test_payouts_by_a_loop_over_weeks(spark):
    draw, rows = random.Random(4), []
    for _ in range(600):
        kind = draw.choice(["capture", "refund", "chargeback", "other"])
        rows.append((draw.randrange(3), draw.choice(["EUR", "USD"]), date(2026, 3, 1) + timedelta(draw.randrange(90)), kind, draw.randrange(1, 500)))
    found = settlements.weekly_balances(spark.createDataFrame(rows, "merchant_id bigint, currency string, settle_date date, kind string, amount_minor bigint"))
    weeks = defaultdict(lambda: defaultdict(int))
    for merchant, currency, day, kind, amount in rows:
        if kind != "other":
            weeks[merchant, currency, day - timedelta(day.weekday())][kind] += amount
    expected, closing = [], defaultdict(int)
    for merchant, currency, week in sorted(weeks):
        sums, opening = weeks[merchant, currency, week], closing[merchant, currency]
        balance = opening + sums["capture"] - sums["refund"] - sums["chargeback"]
        closing[merchant, currency] = min(balance, 0)
        expected.append((merchant, currency, week, opening, sums["capture"], sums["refund"], sums["chargeback"], max(balance, 0), min(balance, 0)))
    assert sorted(map(tuple, found.collect())) == expected
    assert any(r[3] < 0 for r in expected)


def test_no_week_is_paid_twice_and_a_late_line_is_settled(spark, tmp_path):
    for name in ("payments", "settlements"):
        shutil.copyfile(f"{SMALL}/{name}.parquet", tmp_path / f"{name}.parquet")
    base = str(tmp_path)
    paid = lambda: (settlements.payout_orders(spark, base).count(), settlements.payout_orders(spark, base).selectExpr("sum(amount_minor)").first()[0])
    first = settlements.merchant_payouts(spark, base).collect()
    orders = paid()
    assert orders[1] == sum(r.payout_minor for r in first) > 0
    assert sorted(settlements.merchant_payouts(spark, base).collect()) == sorted(first) and paid() == orders

    table = pq.read_table(tmp_path / "settlements.parquet")
    line = next(r for r in table.to_pylist() if r["kind"] == "capture" and r["payment_id"] in set(pq.read_table(tmp_path / "payments.parquet")["payment_id"].to_pylist()))
    late = pa.Table.from_pylist([{**line, "settlement_id": -1, "amount_minor": 10**9}], table.schema)
    pq.write_table(pa.concat_tables([table, late]), tmp_path / "settlements.parquet")
    again = settlements.merchant_payouts(spark, base).collect()
    assert paid()[1] == sum(r.payout_minor for r in again) and paid()[0] > orders[0]


def test_an_emptied_date_has_no_row_any_more(spark, tmp_path):
    for name in ("payments", "settlements", "fx_rates"):
        shutil.copyfile(f"{SMALL}/{name}.parquet", tmp_path / f"{name}.parquet")
    before = payments.merchant_daily_net(spark, str(tmp_path)).collect()
    day = max(r.settle_date for r in before)
    table = pq.read_table(tmp_path / "settlements.parquet")
    pq.write_table(table.filter(pa.array([t.date() != day for t in table["settled_at"].to_pylist()])), tmp_path / "settlements.parquet")
    after = payments.merchant_daily_net(spark, str(tmp_path), day).collect()
    assert sorted(after) == sorted(r for r in before if r.settle_date != day) and len(after) < len(before)
