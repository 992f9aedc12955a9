"""Load-log report jobs over a lake folder.

The reporting day and check time are parameters of the operators; these
jobs use the last recorded day (2026-06-30) and the following midnight.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession

from tidemark.operators import loads
from tidemark.sources.lake import materialize, read_table, run_folder

log = logging.getLogger(__name__)

#: Loads that the launcher has running at the same time.
STARTED_AT_ONCE = 10

CHECK_TIME = dt.datetime(2026, 7, 1)
REPORT_DAY = dt.date(2026, 6, 30)
PROJECT = "ingest_core"
LOAD_TYPE = "data_load"


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "load_log")


def latest_load_status(spark: SparkSession, folder: str) -> DataFrame:
    """Newest status per table, load type and day."""
    return loads.latest_status(_log(spark, folder))


def load_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per project, load type and day: tables attempted, succeeded, failed, and which failed."""
    return loads.run_summary(loads.latest_status(_log(spark, folder)))


def pending_loads_today(spark: SparkSession, folder: str) -> DataFrame:
    """Tables of the core ingest project still to load on the report day."""
    return loads.pending_tables(_log(spark, folder), PROJECT, LOAD_TYPE, REPORT_DAY)


def load_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: last successful data load and hours since it at the check time."""
    return loads.freshness(_log(spark, folder), CHECK_TIME)


def control_launch(spark: SparkSession, folder: str, start: Callable[[Row], None] | None = None) -> DataFrame:
    """Loads and maintenance runs that the launcher starts on the report day.

    With ``start``, each of them is started by ``start(row)``, several at a time.  One
    that can't be started is logged and doesn't keep back the others.
    """
    plan = loads.launch_plan(read_table(spark, folder, "load_control"), _log(spark, folder), REPORT_DAY)
    if not start:
        return plan
    plan = materialize(plan, f"{run_folder(spark, 'launch')}/plan")

    def launch(row: Row) -> None:
        try:
            start(row)
        except Exception:  # one load's failure must not stop the others
            log.exception("%s %s was not started", row["job_type"], row["table_name"])

    with ThreadPoolExecutor(STARTED_AT_ONCE) as pool:
        list(pool.map(launch, plan.toLocalIterator()))
    return plan
