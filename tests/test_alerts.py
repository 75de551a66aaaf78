"""Velocity alerts on feeds that arrive at once, out of order, corrected and over a restart."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sparkfold.streaming import alerts, runner
from tests.conftest import ODD, SMALL, assert_same_rows, duck
from tests.test_streaming import one_file_a_batch, split

SMALLER = os.path.join(os.path.dirname(SMALL), "sf0.01")


@pytest.mark.parametrize("base", [SMALLER, ODD], ids=["sf0.01", "odd"])
def test_matches_reference_sql(spark, base):
    want = duck(base).execute(alerts.PAYMENT_VELOCITY_ALERTS_SQL).fetchall()
    assert want
    assert_same_rows(alerts.payment_velocity_alerts(spark, base).collect(), want)


def test_any_order_and_a_restart(spark, tmp_path, one_file_a_batch):
    split(ODD, str(tmp_path), ["payments", "wallet_payments"], 3)
    late = tmp_path / "wallet_payments.parquet" / "1.parquet"
    kept = pq.read_table(late)
    pq.write_table(kept.slice(0, 0), late)
    before = alerts.payment_velocity_alerts(spark, str(tmp_path)).count()
    pq.write_table(kept, tmp_path / "wallet_payments.parquet" / "later.parquet")
    want = duck(ODD).execute(alerts.PAYMENT_VELOCITY_ALERTS_SQL).fetchall()
    assert before != len(want)
    for _ in range(2):  # the second run finds nothing new
        assert_same_rows(alerts.payment_velocity_alerts(spark, str(tmp_path)).collect(), want)


def test_a_correction_takes_an_alert_back(spark, tmp_path, monkeypatch):
    """Made-up payments around midnight; the fifth one's earlier delivery, which comes last, names another day."""
    monkeypatch.setattr(runner, "BATCH_LIMIT", {"maxFilesPerTrigger": 1})
    start = datetime(2026, 3, 5, 23, 55)
    tables = {n: pq.read_table(f"{SMALL}/{n}.parquet") for n in ("payments", "wallet_payments")}
    row = {**tables["payments"].slice(0, 1).to_pylist()[0], "account_id": 1}

    def write(name: str, file: str, rows: list[dict]) -> None:
        os.makedirs(tmp_path / f"{name}.parquet", exist_ok=True)
        pq.write_table(pa.Table.from_pylist(rows, tables[name].schema), tmp_path / f"{name}.parquet" / file)

    write("payments", "0.parquet", [{**row, "payment_id": i, "merchant_id": i % 2, "event_time": start + timedelta(minutes=2 * i), "received_at": start + timedelta(hours=1)} for i in range(5)])
    write("wallet_payments", "0.parquet", [])
    found = alerts.payment_velocity_alerts(spark, str(tmp_path)).collect()
    assert [(r.window_end, r.n_payments, r.merchant_ids) for r in found] == [(start + timedelta(minutes=8), 5, [0, 1])]
    write("payments", "1.parquet", [{**row, "payment_id": 4, "event_time": start - timedelta(days=9), "received_at": start}])
    assert alerts.payment_velocity_alerts(spark, str(tmp_path)).count() == 0
