"""Job and pipeline health jobs against their reference SQL."""

from __future__ import annotations

import math

import pytest

from tests.oracle import assert_same, duck
from tidemark.operators import jobs
from tidemark.plans import job_health
from tidemark.plans import job_health_sql as sql
from tidemark.sources.lake import read_table

CASES = [
    (job_health.live_entities, sql.LIVE_ENTITIES),
    (job_health.health_alerts, sql.HEALTH_ALERTS),
    (job_health.alert_digest, sql.ALERT_DIGEST),
    (job_health.run_durations, sql.JOB_RUN_DURATIONS),
    (job_health.update_durations, sql.FLOW_UPDATE_DURATIONS),
    (job_health.failure_rate, sql.JOB_FAILURE_RATE),
    (job_health.cadence_gaps, sql.JOB_CADENCE_GAPS),
    (job_health.orphan_runs, sql.ORPHAN_RUNS),
    (job_health.daily_alert_trend, sql.DAILY_ALERT_TREND),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, query):
    assert_same(job(spark, sf001), sf001, query)


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, query):
    assert_same(job(spark, odd), odd, query)


def test_report_reads_back_as_alerts(spark, sf001):
    report = job_health.alert_report(spark, sf001)
    alerts = job_health.health_alerts(spark, sf001)
    assert report.count() == alerts.count()
    assert {r.job_id for r in report.collect()} == {r.job_id for r in alerts.collect()}
    assert all(r.start_time is None or len(r.start_time) == 19 for r in report.collect())


def test_percentiles_within_one_percent_of_exact_rank(spark, sf001):
    got = {(r.workspace_id, r.job_id): r for r in job_health.duration_percentiles(spark, sf001).collect()}
    _, runs = duck(sf001, f"SELECT workspace_id, job_id, list(duration_seconds ORDER BY duration_seconds) "
                          f"FROM ({sql.JOB_RUN_DURATIONS}) WHERE duration_seconds IS NOT NULL GROUP BY ALL")
    assert len(got) == len(runs)
    for ws, job, durations in runs:
        n = len(durations)
        row = got[(ws, job)]
        assert row.runs == n
        tol = max(1, math.floor(0.01 * n))
        for q, value in ((0.5, row.p50), (0.95, row.p95)):
            exact = math.ceil(q * n)
            window = durations[max(0, exact - 1 - tol): exact + tol]
            assert value in window


def test_report_keeps_outer_spaces_and_empty_text(spark, tmp_path, monkeypatch):
    # Made-up alert rows for the test.
    alerts = spark.createDataFrame(
        [("job", "w", "1", " nightly load ", "", None)], "entity_type string, workspace_id string, job_id string, job_name string, tags string, result_state string"
    )
    monkeypatch.setattr(job_health, "health_alerts", lambda *_: alerts)
    monkeypatch.setattr(job_health.jobs, "alerts_as_text", lambda df: df)
    row = job_health.alert_report(spark, str(tmp_path)).first()
    assert (row["job_name"], row["tags"], row["result_state"]) == (" nightly load ", "", None)


def test_one_notice_goes_out_for_each_workspace(spark, sf001, tmp_path):
    folder = str(tmp_path)

    def send(workspace: str, subject: str, body: str) -> None:
        with open(f"{folder}/{workspace}", "a") as out:
            out.write(body + "\n")

    alerts = job_health.health_alerts(spark, sf001, send).collect()
    assert alerts
    for workspace in {r["workspace_id"] for r in alerts}:
        reasons = [line.split(" | ")[0] for line in (tmp_path / workspace).read_text().splitlines() if " | " in line]
        assert reasons == sorted(reasons)
        assert len(reasons) == sum(r["workspace_id"] == workspace for r in alerts)


def test_excluded_ids_never_alert(spark, smallest):
    history, runs = (read_table(spark, smallest, name) for name in ("job_history", "job_runs"))
    ids = {r["job_id"] for r in jobs.health_alerts(history, runs, jobs.JOB, job_health.CHECK_TIME).collect()}
    one = min(ids)
    rules = jobs.AlertRules(excluded_ids=(one,))
    assert {r["job_id"] for r in jobs.health_alerts(history, runs, jobs.JOB, job_health.CHECK_TIME, rules).collect()} == ids - {one}
