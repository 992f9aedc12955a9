"""Changed fields of updates, key sketches, topic subscriptions and alert notices."""

from __future__ import annotations

import base64
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark.functions.decode import decode_text
from tidemark.functions.sql import register_decoders
from tidemark.operators import audit, bronze, cdc, jobs, routing
from tidemark.plans import cdc_jobs, job_health
from tidemark.sources.lake import read_table

AT = dt.datetime(2026, 6, 1)
LOG = "key string, value string, topic string, partition int, offset long, timestamp timestamp, batch_id long"


def encoded(text: str) -> str:
    return base64.b64encode(text.encode()).decode()


def test_changed_fields_compare_decoded_values(spark):
    # Made-up updates: one change each, none, or the same value in another encoding.
    def change(before: object, after: object, op: str = "u") -> str:
        return json.dumps({"op": op, "before": before, "after": after})

    values = [
        change({"id": 1, "name": "a", "description": encoded("old é")}, {"id": 1, "name": "b", "description": encoded("new")}),
        change({"id": 2, "born": "2020-01-01", "active": "1"}, {"id": 2, "born": 18262, "active": True, "extra": 5}),
        change({"id": 3, "active": True}, {"id": 3}),
        change(None, {"id": 4, "name": "x"}),
        change({"id": 5, "name": "x"}, {"id": 5}, "d"),
        "{broken",
        None,
    ]
    rows = [(None, v, "t", 0, i, AT, 7) for i, v in enumerate(values)]
    rows += [(None, change({"id": 1}, {"id": 1, "name": "replayed"}), "t", 0, 0, AT, 9)]
    got = {r["offset"]: tuple(r)[4:] for r in audit.changed_fields(spark.createDataFrame(rows, LOG)).collect()}
    assert got == {0: (1, ["description", "name"], "old é", "new"), 2: (3, ["active"], None, None)}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_the_sql_decoder_agrees_with_the_column_decoder(spark, request, which):
    register_decoders(spark)
    log = read_table(spark, request.getfixturevalue(which), "change_records")
    raw = cdc.unwrap_envelope(log).select(F.col("payload.description").alias("raw"))
    assert raw.where(~F.expr("decode_text(raw)").eqNullSafe(decode_text("raw"))).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_key_sketches_are_exact_here_and_merge(spark, request, which):
    folder = request.getfixturevalue(which)
    decoded = cdc_jobs.decode_change_log(spark, folder).where("id is not null").withColumn("day", F.to_date("ts"))
    exact = {(r[0], r[1]): r[2] for r in decoded.groupBy("topic", "day").agg(F.count_distinct("id")).collect()}
    assert {(r["topic"], r["day"]): r["approx_keys"] for r in cdc_jobs.distinct_keys_daily(spark, folder).collect()} == exact
    sketches = bronze.key_sketches_daily(read_table(spark, folder, "change_records"))
    whole = {r[0]: r[1] for r in decoded.groupBy("topic").agg(F.count_distinct("id")).collect()}
    assert {r["topic"]: r["approx_keys"] for r in bronze.distinct_keys(sketches, ["topic"]).collect()} == whole


def test_a_route_without_a_table_is_an_error(spark):
    routes = spark.createDataFrame([("core", " ", "p", 1)], "schema_name string, table_name string, target_table_prefix string, config_order int")
    with pytest.raises(ValueError, match="needs a schema and a table name"):
        routing.subscriptions(routes, spark.createDataFrame([], LOG))


def test_open_runs_alert_only_as_failed(spark):
    # Made-up jobs: the latest run of each is open, failed while open, or long ended.
    now = dt.datetime(2026, 7, 1)
    history = spark.createDataFrame([("w", i, f"job {i}", None, now - dt.timedelta(days=99), None) for i in ("1", "2", "3", "4 ")], "workspace_id string, job_id string, name string, tags map<string,string>, change_time timestamp, delete_time timestamp")
    day = now - dt.timedelta(days=1)
    old = [("w", i, f"{i}-old", "SUCCEEDED", day, day) for i in ("1", "2", "3", "4 ")]
    latest = [("w", "1", "1-new", None, now, None), ("w", "2", "2-new", "FAILED", now, None)]
    runs = spark.createDataFrame(old + latest, "workspace_id string, job_id string, run_id string, result_state string, period_start_time timestamp, period_end_time timestamp")
    alerts = jobs.health_alerts(history, runs, jobs.JOB, now, jobs.AlertRules(include_open=True, excluded_ids=("4",)))
    lines = [tuple(r) for r in jobs.notice_lines(alerts).orderBy("line").collect()]
    assert lines == [
        ("w", 1, 2, "job", "job 2", "2", "FAILED", "FAILED", "2026-07-01 00:00 UTC", "Still running / never ran"),
        ("w", 2, 2, "job", "job 3", "3", "STALE", "SUCCEEDED", "2026-06-30 00:00 UTC", "2026-06-30 00:00 UTC"),
    ]
    notice = jobs.notices_of_lines(jobs.notice_lines(alerts)).collect()
    assert len(notice) == 1 and [line.split(" | ")[1] for line in notice[0]["body"].split("\n")] == ["job 2", "job 3"]


def test_notice_lines_are_numbered_and_leave_out_ids(spark, sf001):
    rows = job_health.alert_notices(spark, sf001).collect()
    assert rows and not any(r["job_id"].strip().endswith("7") for r in rows)
    for workspace in {r["workspace_id"] for r in rows}:
        own = sorted((r for r in rows if r["workspace_id"] == workspace), key=lambda r: r["line"])
        assert [r["line"] for r in own] == list(range(1, own[0]["alerts"] + 1))
        order = [(r["alert_reason"], r["job_name"] is not None, r["job_name"] or "", r["job_id"], r["entity_type"]) for r in own]
        assert order == sorted(order)


def test_the_report_writes_missing_values_as_empty_fields(spark, sf001):
    report = job_health.alert_report(spark, sf001)
    lines = [r[0] for path in report.inputFiles() for r in spark.read.text(path).collect()]
    assert lines and not any("\\N" in line for line in lines)
    want = sorted(map(str, jobs.alerts_as_text(job_health.health_alerts(spark, sf001)).collect()))
    assert sorted(map(str, report.collect())) == want
