"""Job and pipeline health jobs over a lake folder.

The check time is a parameter of every operator; these jobs use the end of
the recorded period, ``CHECK_TIME`` (midnight UTC, 2026-07-01), so reruns give
the same answer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import jobs
from tidemark.sources.lake import materialize, read_table, run_folder

CHECK_TIME = dt.datetime(2026, 7, 1)
# The daily trend re-runs the check at each midnight from 2 June to 1 July.
TREND_DAYS = [dt.date(2026, 6, 2) + dt.timedelta(days=i) for i in range(30)]


def _tables(spark: SparkSession, folder: str):
    return (
        read_table(spark, folder, "job_history"),
        read_table(spark, folder, "job_runs"),
        read_table(spark, folder, "flow_history"),
        read_table(spark, folder, "flow_updates"),
    )


def live_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Current definition of every job and pipeline that still exists."""
    jh, _, fh, _ = _tables(spark, folder)
    return jobs.live_definitions(jh, jobs.JOB).unionByName(jobs.live_definitions(fh, jobs.PIPELINE))


def health_alerts(spark: SparkSession, folder: str, send: Callable[[str, str, str], None] | None = None) -> DataFrame:
    """Live jobs and pipelines whose latest run failed or that have gone stale.

    With ``send``, one notice per workspace goes out through
    ``send(workspace_id, subject, body)``, its lines ordered by reason and name.
    """
    jh, jr, fh, fu = _tables(spark, folder)
    alerts = jobs.health_alerts(jh, jr, jobs.JOB, CHECK_TIME).unionByName(
        jobs.health_alerts(fh, fu, jobs.PIPELINE, CHECK_TIME)
    )
    if send:
        alerts = materialize(alerts, f"{run_folder(spark, 'alerts')}/alerts")
        jobs.send_notices(jobs.alert_notices(alerts), send)
    return alerts


def alert_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Per workspace: total, failed and stale alerts, and how many are jobs or pipelines."""
    return jobs.alert_digest(health_alerts(spark, folder))


def alert_notices(
    spark: SparkSession, folder: str, excluded: Callable[[Column], Column] = lambda job_id: job_id.endswith("7"), send: Callable[[str, str, str], None] | None = None
) -> DataFrame:
    """The numbered lines of each workspace's notice; runs still open count, ``excluded`` ids don't.

    With ``send``, each workspace that has lines gets one notice through
    ``send(workspace_id, subject, body)``.
    """
    jh, jr, fh, fu = _tables(spark, folder)
    rules = jobs.AlertRules(include_open=True)
    alerts = jobs.health_alerts(jh, jr, jobs.JOB, CHECK_TIME, rules).unionByName(jobs.health_alerts(fh, fu, jobs.PIPELINE, CHECK_TIME, rules))
    lines = jobs.notice_lines(alerts.where(~excluded(F.trim("job_id"))))
    if send:
        lines = materialize(lines, f"{run_folder(spark, 'notices')}/lines")
        jobs.send_notices(jobs.notices_of_lines(lines), send)
    return lines


def alert_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the alert list as a comma-separated report with a header; return it read back."""
    out = f"{run_folder(spark, 'alert_report')}/report"
    text = jobs.alerts_as_text(health_alerts(spark, folder))
    # An empty alert list gives a header-less empty report.
    has_rows = bool(text.take(1))
    # Outer spaces are part of a name, and quoted empty text isn't a missing value.
    exact = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    text.write.mode("overwrite").options(header=has_rows, nullValue="", **exact).csv(out)
    # An unquoted empty field is NULL whatever stands for it; any other marker keeps quoted empty text.
    return spark.read.schema(text.schema).options(header=True, multiLine=True, nullValue=r"\N", **exact).csv(out)


def run_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job runs stitched from hourly periods."""
    return jobs.stitch_runs(read_table(spark, folder, "job_runs"), jobs.JOB)


def update_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Whole pipeline updates stitched from their periods."""
    return jobs.stitch_runs(read_table(spark, folder, "flow_updates"), jobs.PIPELINE)


def failure_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per job: finished runs in the 90 days before the check and the failed share."""
    return jobs.failure_rates(run_durations(spark, folder), jobs.JOB, CHECK_TIME)


def duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile run duration per job."""
    return jobs.duration_percentiles(run_durations(spark, folder), jobs.JOB)


def cadence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per job: longest gap between run starts and time since the last start."""
    return jobs.cadence_gaps(run_durations(spark, folder), jobs.JOB, CHECK_TIME)


def orphan_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs and pipelines with runs but no definition in the history tables."""
    jh, jr, fh, fu = _tables(spark, folder)
    return jobs.orphans(jh, jr, jobs.JOB).unionByName(jobs.orphans(fh, fu, jobs.PIPELINE))


def daily_alert_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Failed and stale alert counts of the check re-run at each midnight in June."""
    jh, jr, fh, fu = _tables(spark, folder)
    return jobs.daily_alert_counts(jh, jr, jobs.JOB, TREND_DAYS).unionByName(
        jobs.daily_alert_counts(fh, fu, jobs.PIPELINE, TREND_DAYS)
    )
