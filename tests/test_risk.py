"""Features of payments as of their own moment."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from sparkfold.plans import risk
from tests.conftest import ODD, SMALL, assert_same_rows, duck

START = datetime(2026, 3, 2)


@pytest.mark.parametrize("base", [SMALL, ODD], ids=["small", "odd"])
def test_matches_reference_sql(spark, base):
    assert_same_rows(risk.payment_risk_features(spark, base).collect(), duck(base).execute(risk.PAYMENT_RISK_FEATURES_SQL).fetchall())


def test_a_larger_change_id_decides_whatever_its_time(spark):
    hour = lambda n: START + timedelta(hours=n)
    payments = spark.createDataFrame([(i, a, hour(t)) for i, (a, t) in enumerate([(1, 0), (1, 1), (1, 3), (1, 5), (1, 9), (2, 9), (3, 9), (None, 9)])],
                                     "payment_id bigint, account_id bigint, event_time timestamp_ntz")
    accounts = spark.createDataFrame([(1, "low"), (2, "high")], "account_id bigint, risk_tier string")
    changes = spark.createDataFrame([(10, 1, "U", hour(1), "medium"), (12, 1, "U", hour(2), "high"), (11, 1, "D", hour(4), None), (13, 1, "D", hour(6), None)],
                                    "change_id bigint, account_id bigint, op string, changed_at timestamp_ntz, risk_tier string")
    found = dict(risk.tier_at_payment(payments, accounts, changes).collect())
    assert found == {0: "low", 1: "medium", 2: "high", 3: "high", 4: None, 5: "high", 6: None}


def test_bounds_of_the_day_and_the_week(spark):
    times = [0, 24, 24 + 1 / 3600, 7 * 24, 7 * 24 + 1 / 3600, 30 * 24]
    rows = [(i, 1, i % 2, START + timedelta(hours=t), 1.0 if i else None) for i, t in enumerate(times)]
    found = risk.payer_history(spark.createDataFrame(rows, "payment_id bigint, account_id bigint, merchant_id bigint, event_time timestamp_ntz, usd double"))
    assert [tuple(r)[1:] for r in sorted(found.collect())] == [(0, 0.0, True), (1, 0.0, True), (1, 1.0, False), (0, 2.0, False), (1, 3.0, False), (0, 0.0, False)]
