"""Row histories and slice deltas against a change-by-change replay and the laws they must keep."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.operators import cdc
from tidemark.plans import cdc_jobs, tenant_exports
from tidemark.sources.lake import read_table

COLUMNS = cdc.ACCOUNTS_SCHEMA.fieldNames()


def replayed_versions(spark, folder: str) -> dict:
    """Versions by id, found by going through the changes one at a time."""
    seen: dict = {}
    for c in cdc_jobs.decode_change_log(spark, folder).where((F.col("topic") == cdc_jobs.ACCOUNTS_TOPIC) & F.col("id").isNotNull()).collect():
        message = c["partition"], c["offset"]
        if message not in seen or c["batch_id"] < seen[message]["batch_id"]:
            seen[message] = c
    by_time: dict = defaultdict(dict)
    for c in sorted(seen.values(), key=lambda c: (c["partition"], c["offset"])):
        by_time[c["id"]][c["ts"]] = c
    versions: dict = defaultdict(list)
    for row in read_table(spark, folder, "accounts").select(*COLUMNS).collect():
        versions[row["id"]].append([tuple(row), None, None])
    for key, changes in by_time.items():
        for ts, change in sorted(changes.items()):
            own = versions[key]
            there = own and own[-1][2] is None
            values = tuple(change[c] for c in COLUMNS)
            if change["op"] != "d" and there and own[-1][0] == values:
                continue
            if there:
                own[-1][2] = ts
            if change["op"] != "d":
                own.append([values, ts, None])
    return {key: own for key, own in versions.items() if own}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_account_history(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = cdc_jobs.account_history(spark, folder).collect()
    got: dict = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["id"], r["version"])):
        got[r["id"]].append([tuple(r[c] for c in COLUMNS), r["valid_from"], r["valid_to"]])
        assert r["version"] == len(got[r["id"]])
    assert dict(got) == replayed_versions(spark, folder)
    current = {tuple(r) for r in cdc_jobs.apply_accounts_by_event_order(spark, folder).select(*COLUMNS).collect()}
    assert {tuple(r[c] for c in COLUMNS) for r in rows if r["valid_to"] is None} == current


def test_the_next_delta_goes_on_where_the_last_ended(spark, sf001, tmp_path):
    first = tenant_exports.tenant_export_delta(spark, sf001, str(tmp_path / "deltas"))
    assert first.columns == ["action", *COLUMNS]
    assert tenant_exports.tenant_export_delta(spark, sf001, str(tmp_path / "deltas")).count() == 0
