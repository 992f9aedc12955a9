"""Raw-log jobs against reference SQL, and the closed-form apply against a batch-by-batch replay."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, rows_of
from tidemark.operators import cdc
from tidemark.plans import cdc_jobs
from tidemark.plans import cdc_jobs_sql as sql
from tidemark.sources.lake import read_table

CASES = [
    (cdc_jobs.replay_audit, sql.BRONZE_REPLAY_AUDIT),
    (cdc_jobs.batch_slice, sql.BRONZE_BATCH_SLICE),
    (cdc_jobs.landed_watermarks, sql.LANDED_HIGH_WATERMARKS),
    (cdc_jobs.topic_parts, sql.TOPIC_PARTS),
    (cdc_jobs.topic_routing, sql.TOPIC_ROUTING),
    (cdc_jobs.partition_skew, sql.PARTITION_SKEW),
    (cdc_jobs.change_batch_metrics, sql.CDC_BATCH_METRICS),
    (cdc_jobs.hot_keys, sql.KEY_CHANGE_TOPK),
    (cdc_jobs.compact_raw_log, sql.COMPACT_BRONZE),
    (cdc_jobs.landing_delay_daily, sql.LANDING_DELAY_DAILY),
    (cdc_jobs.topic_subscriptions, sql.TOPIC_SUBSCRIPTIONS),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, query):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, query)


def _replay_batches(base_rows, decoded_rows):
    """Apply decoded changes batch by batch in Python: upserts, then deletes, of each batch in order."""
    first = {}
    for r in decoded_rows:
        msg = (r["topic"], r["partition"], r["offset"])
        if msg not in first or r["batch_id"] < first[msg]["batch_id"]:
            first[msg] = r
    table = {r["id"]: r for r in base_rows}
    batches = sorted({r["batch_id"] for r in first.values()})
    for b in batches:
        changes = [r for r in first.values() if r["batch_id"] == b and r["id"] is not None]
        upserts = sorted((r for r in changes if r["op"] != "d"), key=lambda r: (r["ts"], r["partition"], r["offset"]))
        for r in upserts:
            table[r["id"]] = r
        for r in changes:
            if r["op"] == "d":
                table.pop(r["id"], None)
    return table


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_batch_apply_equals_sequential_replay(spark, request, which):
    folder = request.getfixturevalue(which)
    log = read_table(spark, folder, "change_records").where(F.col("topic") == cdc_jobs.ACCOUNTS_TOPIC)
    base = read_table(spark, folder, "accounts")
    decoded = cdc.decode_changes(log).collect()
    expected = _replay_batches(base.collect(), decoded)
    cols = cdc.ACCOUNTS_SCHEMA.fieldNames()
    got = rows_of(cdc_jobs.apply_accounts_by_batch(spark, folder), cols)
    want = rows_of(spark.createDataFrame([tuple(r[c] for c in cols) for r in expected.values()], cdc.ACCOUNTS_SCHEMA), cols)
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_late_arrivals_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(cdc_jobs.late_arrivals(spark, folder), folder, sql.LATE_ARRIVAL_REPORT)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_keys_within_bounds(spark, request, which):
    from tests.oracle import duck

    folder = request.getfixturevalue(which)
    _, rows = duck(folder, sql.EXACT_DISTINCT_KEYS_DAILY)
    exact = {(t, d): n for t, d, n in rows}
    got = {(r["topic"], r["day"]): r["approx_keys"] for r in cdc_jobs.distinct_keys_daily(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def _latest_event(base_rows, decoded_rows):
    """Apply decoded changes in Python with the last event per id winning, batches ignored."""
    first = {}
    for r in decoded_rows:
        first.setdefault((r["topic"], r["partition"], r["offset"]), r)
    table = {r["id"]: r for r in base_rows}
    last = {}
    for r in first.values():
        if r["id"] is None:
            continue
        order = (r["ts"], r["partition"], r["offset"])
        if r["id"] not in last or order > last[r["id"]][0]:
            last[r["id"]] = (order, r)
    for i, (_, r) in last.items():
        if r["op"] == "d":
            table.pop(i, None)
        else:
            table[i] = r
    return table


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_event_order_apply_equals_python(spark, request, which):
    folder = request.getfixturevalue(which)
    log = read_table(spark, folder, "change_records").where(F.col("topic") == cdc_jobs.ACCOUNTS_TOPIC)
    base = read_table(spark, folder, "accounts")
    expected = _latest_event(base.collect(), cdc.decode_changes(log).collect())
    cols = cdc.ACCOUNTS_SCHEMA.fieldNames()
    want = rows_of(spark.createDataFrame([tuple(r[c] for c in cols) for r in expected.values()], cdc.ACCOUNTS_SCHEMA), cols)
    assert rows_of(cdc_jobs.apply_accounts_by_event_order(spark, folder), cols) == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_apply_diff_equals_python(spark, request, which):
    folder = request.getfixturevalue(which)
    cols = cdc.ACCOUNTS_SCHEMA.fieldNames()
    before = {r["id"]: r for r in read_table(spark, folder, "accounts").collect()}
    after = {r["id"]: r for r in cdc_jobs.apply_accounts_by_batch(spark, folder).collect()}
    counts = {}
    for i in before.keys() | after.keys():
        if i not in before:
            kind, org = "inserted", after[i]["org_id"]
        elif i not in after:
            kind, org = "deleted", before[i]["org_id"]
        elif any(before[i][c] != after[i][c] for c in cols):
            kind, org = "updated", after[i]["org_id"]
        else:
            continue
        counts[(org, kind)] = counts.get((org, kind), 0) + 1
    got = {(r["org_id"], r["change_kind"]): r["rows"] for r in cdc_jobs.apply_diff(spark, folder).collect()}
    assert got == counts


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_routed_apply_equals_sequential_replay(spark, request, which):
    folder = request.getfixturevalue(which)
    routes = {r["topic"]: r["target_table"] for r in cdc_jobs.routed_topic_targets(spark, folder).collect()}
    log = read_table(spark, folder, "change_records")
    decoded = cdc.decode_changes(log).collect()
    base = read_table(spark, folder, "accounts").collect()
    cols = cdc.ACCOUNTS_SCHEMA.fieldNames()
    want = []
    for target in set(routes.values()):
        rows = [r for r in decoded if routes.get(r["topic"]) == target]
        start = base if target == cdc_jobs.ACCOUNTS_TARGET else []
        want += [(target, *[r[c] for c in cols]) for r in _replay_batches(start, rows).values()]
    got = rows_of(cdc_jobs.apply_routed_targets(spark, folder), ["target_table", *cols])
    expected = rows_of(
        spark.createDataFrame(want, f"target_table string, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in cdc.ACCOUNTS_SCHEMA.fields)}"),
        ["target_table", *cols],
    )
    assert got == expected
