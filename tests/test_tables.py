"""Edge cases of published tables and formats: odd text, rejected feeds, long chains, empty inputs."""

from __future__ import annotations

import shutil
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sparkfold.functions.json import json_string, parse_object
from sparkfold.operators.components import connected_components
from sparkfold.plans import files, orders, payments
from tests.conftest import SMALL


@pytest.mark.parametrize("fmt", files.FORMATS)
def test_formats_keep_odd_strings(spark, tmp_path, fmt):
    texts = ["plain", "", None, " pad ", "\tlead", "trail\t", "a\nb", 'say "hi"', '""', "a,b", "\\", "=", "null", "é 語 😀"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    files.write_format(rows, fmt, str(tmp_path / fmt))
    back = files.read_format(spark, fmt, str(tmp_path / fmt), "id int, text string")
    assert [r.text for r in back.orderBy("id").collect()] == texts


def test_only_one_whole_object_is_json(spark):
    good = ['{"a":1}', ' {"a":{"b":[1,2]}} ', "{}"]
    bad = ['{"a":1} {"b":2}', '{"a":1},{"b":2}', '{"a":1} junk}', '{"a":1}}', '{"a":1}], [{"b":2}', '{"a":1}, "c":{"b":2}',
           "[1]", "1", "", None, "{'a':1}", '{"a":1', '{"a":1,"a":2}']
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r[0] for r in rows.where(parse_object("t").isNotNull()).collect()] == good


def test_text_is_parsed_no_more_than_twice_for_a_member(spark):
    plan = spark.createDataFrame([('{"a":"x"}',)], "t string").select(json_string(parse_object("t"), "$.a").alias("a"))
    assert plan.first().a == "x"
    assert str(plan._jdf.queryExecution().analyzed()).count("try_parse_json(") == 2


def test_long_chain_is_one_component(spark):
    chain = spark.range(1000).select((F.col("id") * 7919 % 1001).alias("a"), ((F.col("id") + 1) * 7919 % 1001).alias("b"))
    found = connected_components(chain)
    assert found.count() == 1001 and found.select("component").distinct().collect() == [(0,)]


def test_grand_total_without_orders_and_infinite_price(spark, tmp_path):
    table = pq.read_table(f"{SMALL}/orders.parquet")
    pq.write_table(table.slice(0, 0), tmp_path / "orders.parquet")
    assert [tuple(r) for r in orders.order_totals_rollup(spark, str(tmp_path)).collect()] == [(None, None, 3, 0, None)]
    row = table.slice(0, 1).to_pylist()[0]
    rows = [{**row, "o_orderkey": i, "o_totalprice": p} for i, p in enumerate([5.0, float("inf"), float("nan"), None])]
    pq.write_table(pa.Table.from_pylist(rows, table.schema), tmp_path / "orders.parquet")
    ranks = {r.o_orderkey: r.rn for r in orders.orders_rank_per_customer(spark, str(tmp_path)).collect()}
    assert ranks == {2: 1, 1: 2, 0: 3, 3: 4}


@pytest.fixture
def feed(tmp_path):
    """Writes a made-up payment feed: copies of one payment with the given changes."""
    shutil.copyfile(f"{SMALL}/fx_rates.parquet", tmp_path / "fx_rates.parquet")
    table = pq.read_table(f"{SMALL}/payments.parquet")
    row = {**table.slice(0, 1).to_pylist()[0], "amount_minor": 100, "currency": "USD", "status": "approved"}

    def write(*changes):
        rows = [{**row, **{k: v(row[k]) if callable(v) else v for k, v in c.items()}} for c in changes]
        pq.write_table(pa.Table.from_pylist(rows, table.schema), tmp_path / "payments.parquet")
        return str(tmp_path)
    return write


@pytest.mark.parametrize("days", [1, None])
def test_rejected_payment_stays_rejected_when_sent_again(spark, feed, days):
    later = lambda t: t + timedelta(days=1)
    base = feed({"payment_id": 1, "amount_minor": -5}, {"payment_id": 1, "received_at": later},
                {"payment_id": 2}, {"payment_id": 2, "amount_minor": None, "received_at": later})
    merged = payments.payments_incremental_merge(spark, base, batches_per_merge=days)
    assert [r.payment_id for r in merged.collect()] == [2]
    assert [r.payment_id for r in payments.payments_clean(spark, base).collect()] == [2]


def test_all_rejected_and_corrected_time(spark, feed):
    base = feed({"payment_id": 1, "status": "nonsense"})
    assert payments.payments_clean(spark, base).count() == 0
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        payments.payments_clean(spark, feed({"payment_id": 1}))
        again = payments.payments_clean(spark, feed({"payment_id": 1, "event_time": lambda t: t + timedelta(days=3)}))
        assert again.count() == 1
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_one_date_is_computed_again(spark, tmp_path):
    for name in ("payments", "settlements", "fx_rates"):
        shutil.copyfile(f"{SMALL}/{name}.parquet", tmp_path / f"{name}.parquet")
    before = {tuple(r) for r in payments.merchant_daily_net(spark, str(tmp_path)).collect()}
    day = max(r[1] for r in before)
    table = pq.read_table(tmp_path / "settlements.parquet")
    pq.write_table(table.set_column(table.schema.get_field_index("kind"), "kind", pa.array(["refund"] * table.num_rows)),
                   tmp_path / "settlements.parquet")
    after = {tuple(r) for r in payments.merchant_daily_net(spark, str(tmp_path), day).collect()}
    assert {r for r in after if r[1] != day} == {r for r in before if r[1] != day}
    assert all(r[3] == 0 for r in after if r[1] == day) and len(after) == len(before)
