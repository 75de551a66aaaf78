"""Streaming jobs on feeds that arrive out of order, in several files and in several runs."""

from __future__ import annotations

import os
import shutil
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.utils import AnalysisException

from sparkfold.streaming import jobs, runner
from tests.conftest import ODD, SMALL, duck


@pytest.fixture
def one_file_a_batch(monkeypatch):
    monkeypatch.setattr(runner, "BATCH_LIMIT", {"maxFilesPerTrigger": 1})


def split(source: str, base: str, names: list[str], parts: int) -> None:
    """Tables of ``source`` as folders of ``parts`` files that all span the whole time."""
    for name in names:
        table = pq.read_table(f"{source}/{name}.parquet")
        os.makedirs(f"{base}/{name}.parquet")
        for i in range(parts):
            pq.write_table(table.take(list(range(i, table.num_rows, parts))), f"{base}/{name}.parquet/{i}.parquet")
    for other in os.listdir(source):
        if other.endswith(".parquet") and other[:-8] not in names:
            shutil.copyfile(f"{source}/{other}", f"{base}/{other}")


def expected(source: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duck(source)
    return sorted(con.sql(f"select {', '.join(columns)} from ({sql})").fetchall())


def test_clicks_pair_in_any_order(spark, tmp_path, one_file_a_batch):
    split(ODD, str(tmp_path), ["events"], 4)
    found = jobs.clicks_to_purchases(spark, str(tmp_path))
    keys = ["click_event_id", "purchase_event_id"]
    want = expected(ODD, jobs.CLICKS_TO_PURCHASES_SQL, keys)
    assert want and sorted(tuple(r) for r in found.select(*keys).collect()) == want


def test_captures_pair_in_any_order_and_after_a_restart(spark, tmp_path, one_file_a_batch):
    split(SMALL, str(tmp_path), ["payments", "settlements"], 3)
    late = tmp_path / "settlements.parquet" / "1.parquet"
    kept = pq.read_table(late)
    pq.write_table(kept.slice(0, 0), late)
    keys = ["payment_id", "settlement_id"]
    want = expected(SMALL, jobs.STREAM_CAPTURE_JOIN_SQL, keys)
    before = jobs.stream_capture_join(spark, str(tmp_path)).count()
    pq.write_table(kept, tmp_path / "settlements.parquet" / "later.parquet")
    found = jobs.stream_capture_join(spark, str(tmp_path))
    assert 0 < before < len(want)
    assert sorted(tuple(r) for r in found.select(*keys).collect()) == want


def test_captures_pair_with_the_earliest_delivery_only(spark, tmp_path):
    split(SMALL, str(tmp_path), [], 1)
    keys = ["payment_id", "settlement_id"]
    before = expected(SMALL, jobs.STREAM_CAPTURE_JOIN_SQL, keys)
    payments = pq.read_table(f"{SMALL}/payments.parquet")
    # made up: one paired payment was first delivered a month before, and its captures are too late for that
    row = next(r for r in payments.to_pylist() if r["payment_id"] == before[0][0])
    month = timedelta(days=30)
    earlier = {**row, "event_time": row["event_time"] - month, "received_at": row["received_at"] - month}
    pq.write_table(pa.concat_tables([payments, pa.Table.from_pylist([earlier], payments.schema)]), tmp_path / "payments.parquet")
    want = expected(str(tmp_path), jobs.STREAM_CAPTURE_JOIN_SQL, keys)
    assert want == [pair for pair in before if pair[0] != row["payment_id"]]
    assert sorted(tuple(r) for r in jobs.stream_capture_join(spark, str(tmp_path)).select(*keys).collect()) == want


def test_folder_tables_by_uri_equal_plain_paths(spark, tmp_path):
    split(SMALL, str(tmp_path), ["payments"], 3)
    plain = {tuple(r) for r in jobs.stream_payment_dedup(spark, str(tmp_path)).collect()}
    by_uri = {tuple(r) for r in jobs.stream_payment_dedup(spark, f"file://{tmp_path}").collect()}
    assert plain and by_uri == plain


def test_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        jobs.stream_payment_dedup(spark, str(tmp_path / "none"))


def test_late_rows_are_dropped_and_open_windows_wait(spark, tmp_path, one_file_a_batch):
    schema = pq.read_schema(f"{SMALL}/payments.parquet")
    first = spark.read.parquet(f"{SMALL}/payments.parquet").limit(1)
    os.makedirs(tmp_path / "payments.parquet")
    # made-up arrival: hours 1 and 9, then one row for hour 1, which is closed by then, and hour 12
    for i, hours in enumerate([(1, 1, 9), (10,), (1, 12), (13,)]):
        rows = first.toArrow().cast(schema).to_pylist() * len(hours)
        rows = [{**r, "event_time": r["event_time"].replace(hour=h, minute=5)} for r, h in zip(rows, hours)]
        path = tmp_path / "payments.parquet" / f"{i}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    found = {r.window_start.hour: r.n_rows for r in jobs.stream_late_counts(spark, str(tmp_path)).collect()}
    assert found[1] == 2
    assert 13 not in found
