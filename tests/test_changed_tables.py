"""Tables that are changed in place: which files are written again, and what a second run does."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sparkfold.plans import accounts, erasure, payments
from sparkfold.sources.warehouse import table_dir, update_table
from tests.conftest import ODD, SMALL, assert_same_rows, duck


def files(path: str) -> dict[str, int]:
    """Data files below ``path`` with the time of their last change."""
    root = Path(path.removeprefix("file:"))
    return {str(f.relative_to(root)): os.stat(f).st_mtime_ns for f in root.rglob("part-*.parquet")}


def copy(source: str, target: Path, *names: str) -> str:
    for name in names:
        shutil.copyfile(f"{source}/{name}.parquet", target / f"{name}.parquet")
    return str(target)


def add_change(base: str, **values) -> None:
    """A made-up change at the end of the feed."""
    table = pq.read_table(f"{base}/account_changes.parquet")
    last = max(table.to_pylist(), key=lambda r: r["change_id"])
    pq.write_table(pa.concat_tables([table, pa.Table.from_pylist([{**last, "change_id": last["change_id"] + 1, **values}], table.schema)]),
                   f"{base}/account_changes.parquet")


def test_only_partitions_that_differ_are_written(spark, tmp_path):
    rows = lambda *r: spark.createDataFrame(list(r), "id int, note string, part int")
    path = str(tmp_path / "t")
    read = lambda: sorted(map(tuple, spark.read.schema("id int, note string, part int").parquet(path).collect()))
    assert sorted(update_table(rows((1, "a", 0), (2, None, 1), (3, "c", 2)), path, "part")) == [0, 1, 2]
    before = files(path)
    assert update_table(rows((3, "c", 2), (1, "a", 0), (2, None, 1)), path, "part") == [] and files(path) == before
    assert sorted(update_table(rows((1, "a", 0), (2, "b", 1)), path, "part")) == [1, 2]
    assert read() == [(1, "a", 0), (2, "b", 1)]
    assert {f for f in before if f.startswith("part=0")} == {f for f in files(path) if f.startswith("part=0")}


@pytest.mark.parametrize("query,sql,names", [(accounts.account_merge, accounts.ACCOUNT_MERGE_SQL, ["accounts_current"]),
                                             (accounts.account_history, accounts.ACCOUNT_HISTORY_SQL, ["account_versions_closed", "account_versions_current"])])
def test_a_new_change_writes_one_part(spark, tmp_path, query, sql, names):
    base = copy(ODD, tmp_path, "accounts", "account_changes")
    query(spark, base)
    before = [files(table_dir(spark, base, n)) for n in names]
    assert_same_rows(query(spark, base).collect(), duck(base).execute(sql).fetchall())
    assert [files(table_dir(spark, base, n)) for n in names] == before
    account = duck(base).execute("select min(account_id) from accounts").fetchone()[0]
    add_change(base, account_id=account, op="U", email="new@example.com")
    assert_same_rows(query(spark, base).collect(), duck(base).execute(sql).fetchall())
    after = [files(table_dir(spark, base, n)) for n in names]
    assert len({f.split("/")[0] for f in set(before[-1]) ^ set(after[-1])}) == 1
    if len(names) == 2:  # closed versions are only added to
        assert before[0].items() <= after[0].items()
        add_change(base, account_id=account, op="U", change_id=-5)  # comes late, before all others
        assert_same_rows(query(spark, base).collect(), duck(base).execute(sql).fetchall())


@pytest.mark.parametrize("source", [SMALL, ODD], ids=["small", "odd"])
def test_erasure_keeps_all_but_personal_data(spark, source, tmp_path):
    base = copy(source, tmp_path, "accounts", "account_changes", "payments", "fx_rates")
    found = erasure.account_erasure(spark, base)
    assert_same_rows(found.collect(), duck(base).execute(erasure.ACCOUNT_ERASURE_SQL).fetchall())
    gone = {r[0] for r in erasure.deleted_accounts(accounts.valid_changes(spark, base)).collect()}
    history = accounts.read_history(spark, base).collect()
    assert any(r.account_id in gone for r in history) and any(r.email for r in history)
    assert all(r.email is None and r.display_name is None for r in history if r.account_id in gone)


def test_erasure_writes_only_dates_of_deleted_accounts(spark, tmp_path):
    base = copy(SMALL, tmp_path, "accounts", "account_changes", "payments", "fx_rates")
    erasure.account_erasure(spark, base)
    tables = [table_dir(spark, base, n) for n in ("payments_clean", "account_versions_closed", "account_versions_current")]
    before = [files(t) for t in tables]
    erasure.account_erasure(spark, base)
    assert [files(t) for t in tables] == before

    one = duck(base).execute("select account_id, count(*) n from payments where account_id is not null group by 1 order by n, 1").fetchall()
    gone = {r[0] for r in erasure.deleted_accounts(accounts.valid_changes(spark, base)).collect()}
    account = next(a for a, _ in one if a not in gone and payments.clean_payments_frame(spark, base, ["account_id"]).where(f"account_id = {a}").count())
    dates = {f"event_date={r[0]}" for r in payments.clean_payments_frame(spark, base, ["account_id"]).where(f"account_id = {account}").select("event_date").collect()}
    add_change(base, account_id=account, op="D", email=None, display_name=None, country=None, risk_tier=None)
    assert erasure.account_erasure(spark, base).where(f"account_id = {account}").count() == 0
    changed = {f.split("/")[0] for f, _ in set(before[0].items()) ^ set(files(tables[0]).items())}
    assert changed == dates
