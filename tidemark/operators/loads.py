"""Load-log reporting: newest status per table and day, run summaries, freshness.

Table loads append status rows (``started``, ``success``, ``failed``, ...)
to a load log.  The launcher and the reports below read the *newest* row of
each table, load type and UTC day.  Every query is one partial aggregate
keyed by table and day; the log grows by a few rows per table and run, so
no group is large.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.decode import utc_date

# Status texts that mark a finished load; compared exactly (no trimming or case folding).
MAINTENANCE_DONE = "Optimization Process Completed"
COMPLETE_STATUSES = ["success", MAINTENANCE_DONE]
FAILED_STATUS = "failed"

_GROUP = ["project", "load_type", "table_name"]


def latest_status(log: DataFrame) -> DataFrame:
    """The newest row per (project, load_type, table_name, UTC day).

    Ties on ``run_stat_ts`` go to the greatest status text, NULL lowest.
    """
    order = F.struct(F.col("run_stat_ts"), F.col("status").isNotNull(), F.col("status"))
    return (
        log.select(*_GROUP, utc_date("run_stat_ts").alias("day"), "status", "run_stat_ts")
        .groupBy(*_GROUP, "day")
        .agg(F.max_by(F.struct("status", "run_stat_ts"), order).alias("_l"))
        .select(*_GROUP, "day", F.col("_l.status").alias("status"), F.col("_l.run_stat_ts").alias("run_stat_ts"))
    )


def is_complete(status: Column) -> Column:
    return F.coalesce(status.isin(COMPLETE_STATUSES), F.lit(False))


def run_summary(latest: DataFrame) -> DataFrame:
    """Per project, load type and day: tables, succeeded, failed and the failed tables."""
    ok = is_complete(F.col("status"))
    return latest.groupBy("project", "load_type", "day").agg(
        F.count(F.lit(1)).alias("tables"),
        F.count_if(ok).alias("succeeded"),
        F.array_sort(F.collect_set(F.when(~ok, F.col("table_name")))).alias("failed_tables"),
    ).select(
        "project",
        "load_type",
        "day",
        "tables",
        "succeeded",
        (F.col("tables") - F.col("succeeded")).alias("failed"),
        "failed_tables",
    )


def pending_tables(log: DataFrame, project: str, load_type: str, day: dt.date) -> DataFrame:
    """Known tables of a project and load type whose newest status on ``day`` is not complete.

    A table is complete when any row tied on the day's greatest ``run_stat_ts``
    has a complete status, so the newest rows are reduced with a max over a
    completeness flag rather than one arbitrary tied row.
    """
    scoped = log.where((F.col("project") == project) & (F.col("load_type") == load_type))
    known = scoped.select("table_name").distinct()
    today = scoped.where(utc_date("run_stat_ts") == F.lit(day))
    newest = today.groupBy("table_name").agg(
        F.max_by(is_complete(F.col("status")), F.struct("run_stat_ts", is_complete(F.col("status")))).alias("done")
    )
    complete = newest.where("done").select("table_name")
    return known.join(complete, "table_name", "left_anti")


def launch_plan(control: DataFrame, log: DataFrame, day: dt.date, check_completed: bool = True) -> DataFrame:
    """One row for each load and maintenance run to start on ``day``.

    Candidates are the active control entries of both job types.  With
    ``check_completed``, those whose newest log row of the day is complete are
    left out: maintenance needs its own final status, a data load may also end
    with ``success``.  Of log rows that tie as newest one complete row is enough.
    All maintenance runs share one script, so theirs is NULL.
    """
    entry = ["src_sys_cd", "load_group", "project"]
    script = F.replace("script_path", F.lit("notebook://"), F.lit(""))
    loads = active_entries(control, "data_load").select(*entry, F.lit("data_load").alias("job_type"), "table_name", script.alias("script"))
    upkeep = active_entries(control, "optimize").select(
        *entry, F.lit("optimize").alias("job_type"), "table_name", F.lit(None).cast("string").alias("script")
    )
    candidates = loads.unionByName(upkeep).distinct()
    if not check_completed:
        return candidates
    complete = F.coalesce(
        (F.col("status") == MAINTENANCE_DONE) | ((F.col("load_type") == "data_load") & (F.col("status") == "success")), F.lit(False)
    )
    done = (
        log.where(utc_date("run_stat_ts") == F.lit(day))
        .groupBy("project", F.col("load_type").alias("job_type"), "table_name")
        .agg(F.max(F.struct("run_stat_ts", complete.alias("done"))).alias("newest"))
        .where("newest.done")
    )
    return candidates.join(done, ["project", "job_type", "table_name"], "left_anti").select(*entry, "job_type", "table_name", "script")


def freshness(log: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per table with data loads: last success, hours since it at ``as_of`` and failed days."""
    loads = log.where(F.col("load_type") == "data_load")
    as_of_micros = int(as_of.replace(tzinfo=dt.UTC).timestamp() * 1_000_000)
    last = loads.groupBy("project", "table_name").agg(
        F.max(F.when(F.col("status") == "success", F.col("run_stat_ts"))).alias("last_success")
    )
    failed = (
        latest_status(loads)
        .where(F.col("status") == FAILED_STATUS)
        .groupBy("project", "table_name")
        .agg(F.count_distinct("day").alias("failed_days"))
    )
    return last.join(failed, ["project", "table_name"], "left").select(
        "project",
        "table_name",
        "last_success",
        ((F.lit(as_of_micros) - F.unix_micros("last_success")) / F.lit(3600 * 1_000_000)).alias("hours_since"),
        F.coalesce("failed_days", F.lit(0)).cast("bigint").alias("failed_days"),
    )


def active_entries(control: DataFrame, job_type: str = "data_load") -> DataFrame:
    """Control entries that are active and have a script.

    ``control`` has ``is_active`` (``Y`` when active) and ``script_path``, where
    the text ``null`` also means none.  ``optimize`` jobs also need
    ``optimize_flag`` and ``vacuum_flag`` to be true, in any case.
    """
    keep = (F.col("is_active") == "Y") & ~F.trim("script_path").isin("", "null")
    if job_type == "optimize":
        keep = keep & (F.lower("optimize_flag") == "true") & (F.lower("vacuum_flag") == "true")
    return control.where(F.coalesce(keep, F.lit(False)))


def select_control_rows(
    control: DataFrame,
    system: str,
    load_group: str,
    project: str,
    tables: list[str] | None = None,
    job_type: str = "data_load",
) -> DataFrame:
    """The active entries of one source system, load group and project, optionally of listed tables only."""
    keep = (F.col("src_sys_cd") == system) & (F.col("load_group") == load_group) & (F.col("project") == project)
    if tables is not None:
        keep = keep & F.col("table_name").isin(tables)
    return active_entries(control, job_type).where(keep)


def load_summary(results: DataFrame) -> DataFrame:
    """Totals of a load run's per-table results: tables, succeeded, failed and the failed tables.

    ``results`` has ``table_name`` and ``status`` (``success`` or anything
    else for a failure); one aggregate row comes back.
    """
    ok = F.col("status") == "success"
    return results.agg(
        F.count(F.lit(1)).alias("tables"),
        F.count_if(ok).alias("succeeded"),
        F.count_if(~ok | F.col("status").isNull()).alias("failed"),
        F.array_sort(F.collect_set(F.when(~ok | F.col("status").isNull(), F.col("table_name")))).alias("failed_tables"),
    )
