"""Load-log reports against their reference SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tidemark.plans import load_reports
from tidemark.plans import load_reports_sql as sql

CASES = [
    (load_reports.latest_load_status, sql.LATEST_LOAD_STATUS),
    (load_reports.load_run_summary, sql.LOAD_RUN_SUMMARY),
    (load_reports.pending_loads_today, sql.PENDING_LOADS_TODAY),
    (load_reports.load_freshness, sql.LOAD_FRESHNESS),
    (load_reports.control_launch, sql.CONTROL_LAUNCH),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, query):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, query)


def test_the_launcher_starts_each_load_once(spark, sf001):
    started = []

    def start(row):
        started.append(tuple(row))
        if len(started) == 1:
            raise OSError("scheduler busy")  # made up for the test

    plan = load_reports.control_launch(spark, sf001, start)
    assert started and sorted(map(str, started)) == sorted(str(tuple(r)) for r in plan.collect())
