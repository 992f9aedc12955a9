"""Tenant export jobs against their reference SQL, plus ledger and cleaning cases."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_same
from tidemark.operators import tenants
from tidemark.plans import tenant_exports
from tidemark.plans import tenant_exports_sql as sql

CASES = [
    (tenant_exports.tenant_export_accounts, sql.TENANT_EXPORT_ACCOUNTS),
    (tenant_exports.tenant_export_changes, sql.TENANT_EXPORT_CHANGES),
    (tenant_exports.tenant_export_shared, sql.TENANT_EXPORT_SHARED),
    (tenant_exports.tenant_column_detect, sql.TENANT_COLUMN_DETECT),
    (tenant_exports.tenant_row_counts, sql.TENANT_ROW_COUNTS),
    (tenant_exports.active_account_count, sql.ACTIVE_ACCOUNT_COUNT),
    (tenant_exports.clean_account_text, sql.CLEAN_ACCOUNT_TEXT),
    (tenant_exports.tenant_leak_check, sql.TENANT_LEAK_CHECK),
    (tenant_exports.tenant_export, sql.TENANT_EXPORT),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, query):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, query)


def test_control_characters_removed(spark):
    # Made-up text for the test: tabs, newlines, DEL, a C1 control and non-ASCII letters.
    df = spark.createDataFrame(
        [(1, "a\tb\r\nc\x7fd\x85e", "Zoë 北京", None), (2, "\x01\x02", "  x  ", "")],
        "id bigint, org_id string, name string, description string",
    )
    got = {r["id"]: r for r in tenants.strip_control_characters(df, ["org_id", "name", "description"]).collect()}
    assert got[1]["org_id"] == "abcde"
    assert got[1]["name"] == "Zoë 北京"
    assert got[1]["description"] is None
    assert got[2]["org_id"] == ""
    assert got[2]["name"] == "  x  "


def test_ledger_inserts_updates_and_keeps(spark):
    at = dt.datetime(2026, 7, 1)
    before = dt.datetime(2026, 6, 1)
    current = spark.createDataFrame(
        [("accounts", "t1", 5, before), ("accounts", "t2", 7, before), ("accounts", None, 1, before)],
        tenants.LEDGER_SCHEMA,
    )
    exported = spark.createDataFrame(
        [("accounts", "t1", 6), ("accounts", "t2", 7), ("accounts", "t3", 2), ("accounts", None, 1)],
        "table_name string, org_id string, version bigint",
    )
    got = {(r["org_id"]): (r["version"], r["recorded_at"], r["action"]) for r in tenants.ledger_update(current, exported, at).collect()}
    assert got == {
        "t1": (6, at, "update"),
        "t2": (7, before, "unchanged"),
        "t3": (2, at, "insert"),
        None: (1, before, "unchanged"),
    }


def test_unknown_strategy_never_exports_all_rows(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "id bigint, org_id string")
    summary, _ = tenants.export_tenant(
        spark, [tenants.ExportTable("t", "everything")], lambda name: df, "a", str(tmp_path)
    )
    row = summary.collect()[0]
    assert row["status"] == "failed" and row["rows"] is None


def test_leak_check_flags_foreign_rows(spark):
    owners = spark.createDataFrame([(1, "a"), (2, "b")], "_key bigint, _owner string")
    exported = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    expected = spark.createDataFrame([(1,)], "id bigint")
    check = tenants.leak_check(exported, owners, "a", "t", expected, lambda df: df["id"])
    row = check.collect()[0]
    assert (row["expected"], row["exported"], row["foreign"]) == (1, 3, 2)
    with pytest.raises(RuntimeError):
        tenants.assert_no_leaks(check)


def test_exports_share_one_ledger(spark, smallest, tmp_path, monkeypatch):
    ledger = str(tmp_path / "ledger")
    for version in (1, 1, 2):
        monkeypatch.setattr(tenant_exports, "_table_version", lambda *_, v=version: v)
        tenant_exports.tenant_export(spark, smallest, ledger)
    entries = spark.read.parquet(ledger)
    assert sorted(r["version"] for r in entries.where("table_name = 'accounts'").collect()) == [1, 2]
    assert {r["version"] for r in tenants.current_ledger(entries).collect()} == {2}


def test_leak_fails_the_export_even_if_another_table_failed(spark, smallest, monkeypatch):
    tables = [tenants.ExportTable("accounts", "tenant_column"), tenants.ExportTable("change_records", "everything")]
    monkeypatch.setattr(tenant_exports, "EXPORT_TABLES", tables)
    monkeypatch.setattr(tenants, "by_tenant_column", lambda df, *_: df)
    with pytest.raises(RuntimeError, match="export check failed"):
        tenant_exports.tenant_export(spark, smallest)
