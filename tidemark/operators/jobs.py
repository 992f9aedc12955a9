"""Job and managed-pipeline health: definitions, stitched runs, alerts and trends.

Two entity types share one shape.  A *history* table has one row per change
of a definition (``change_time``, ``delete_time``, ``name``, ``tags``); a
*timeline* table has one row per run period (long runs are cut at each hour,
only the final period carries the result).  ``EntityKind`` names the columns
and the failing result states of each type, so every operator below serves
both jobs and pipelines.

History and timeline tables are orders of magnitude smaller than the data
the jobs move, but they still grow with time: everything is a partial
aggregate or a window partitioned by entity (and, for ordered scans, by day),
never a driver-side loop.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.decode import utc_date

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Result states that count as a failed job run / pipeline update.
JOB_FAILED_STATES = ["FAILED", "TIMEDOUT", "ERROR"]
PIPELINE_FAILED_STATES = ["FAILED", "CANCELED"]


@dataclass(frozen=True)
class EntityKind:
    """Column names and failing result states of one entity type."""

    entity_type: str
    id_col: str
    run_col: str
    failed_states: tuple[str, ...]


JOB = EntityKind("job", "job_id", "run_id", tuple(JOB_FAILED_STATES))
PIPELINE = EntityKind("pipeline", "pipeline_id", "update_id", tuple(PIPELINE_FAILED_STATES))


@dataclass(frozen=True)
class AlertRules:
    """Thresholds of the health check.

    A live entity alerts FAILED when its latest run period failed, else STALE
    when that period ended more than ``stale_after_hours`` before the check.
    Names containing a ``slow_cadence_markers`` entry get ``slow_stale_after_hours``
    instead.  Names containing an ``excluded_name_markers`` entry, and entities
    whose ``dag`` tag equals one of ``excluded_dags`` (case-sensitive) or whose
    trimmed id is in ``excluded_ids``, never alert.  Only periods that ended within
    ``lookback_days`` count, and with ``include_open`` those that have not ended.
    """

    lookback_days: int = 90
    stale_after_hours: int = 2
    slow_stale_after_hours: int = 24
    slow_cadence_markers: tuple[str, ...] = ("recon", "org_aggregated_data")
    excluded_name_markers: tuple[str, ...] = ("historical",)
    excluded_dags: tuple[str, ...] = ("backfill",)
    include_open: bool = False
    excluded_ids: tuple[str, ...] = ()


def _micros(ts: Column | str) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def _ts(value: dt.datetime | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.timestamp_micros(F.lit(int(value.replace(tzinfo=dt.UTC).timestamp() * MICROS_PER_SECOND)))


def _whole_seconds(later: Column, earlier: Column) -> Column:
    return F.floor((_micros(later) - _micros(earlier)) / F.lit(MICROS_PER_SECOND)).cast("bigint")


# ---------------------------------------------------------------------------
# Definitions


def _collapse_tied_changes(history: DataFrame, kind: EntityKind) -> DataFrame:
    """One row per (entity, change_time); a row without delete_time wins a tie."""
    live_first = F.struct(F.col("delete_time").isNull(), F.col("delete_time"))
    return history.groupBy("workspace_id", kind.id_col, "change_time").agg(
        F.max_by(F.struct("name", "tags", "delete_time"), live_first).alias("_d")
    ).select(
        "workspace_id",
        F.col(kind.id_col).alias("entity_id"),
        "change_time",
        F.col("_d.name").alias("name"),
        F.col("_d.tags").alias("tags"),
        F.col("_d.delete_time").alias("delete_time"),
    )


def live_definitions(history: DataFrame, kind: EntityKind, as_of: dt.datetime | None = None) -> DataFrame:
    """Current definition of every entity that still exists.

    Per entity the latest change decides (with ``as_of``, the latest change
    strictly before it); the entity lives when that change has no delete time.
    """
    if as_of is not None:
        history = history.where(F.col("change_time") < _ts(as_of))
    collapsed = _collapse_tied_changes(history, kind)
    latest = collapsed.groupBy("workspace_id", "entity_id").agg(
        F.max_by(F.struct("change_time", "name", "tags", "delete_time"), "change_time").alias("_d")
    )
    return latest.where(F.col("_d.delete_time").isNull()).select(
        F.lit(kind.entity_type).alias("entity_type"),
        "workspace_id",
        "entity_id",
        F.col("_d.name").alias("name"),
        F.col("_d.tags").alias("tags"),
        F.col("_d.change_time").alias("change_time"),
    )


def live_definitions_by_day(history: DataFrame, kind: EntityKind, days: list[dt.date]) -> DataFrame:
    """Live definitions as of midnight of each of ``days``, tagged with ``day``.

    Each collapsed change is the current one from just after its change time
    up to and including the next change time; it is expanded to the report
    days in that interval (at most ``len(days)`` per change), so no join of
    all changes with all days is needed.
    """
    collapsed = _collapse_tied_changes(history, kind)
    w = Window.partitionBy("workspace_id", "entity_id").orderBy("change_time")
    with_next = collapsed.withColumn("_next", F.lead("change_time").over(w))
    first, last = min(days), max(days)
    # The first report midnight strictly after the change, and the last one at or before the next change.
    from_day = F.date_add(utc_date("change_time"), 1)
    to_day = F.coalesce(utc_date("_next"), F.lit(last))
    lo = F.greatest(from_day, F.lit(first))
    hi = F.least(to_day, F.lit(last))
    expanded = with_next.where(lo <= hi).select("*", F.explode(F.sequence(lo, hi)).alias("day"))
    day_set = [F.lit(d) for d in days]
    return expanded.where(F.col("delete_time").isNull() & F.col("day").isin(day_set)).select(
        "day",
        F.lit(kind.entity_type).alias("entity_type"),
        "workspace_id",
        "entity_id",
        "name",
        "tags",
        "change_time",
    )


# ---------------------------------------------------------------------------
# Run timelines


def stitch_runs(timeline: DataFrame, kind: EntityKind) -> DataFrame:
    """Whole runs from run periods: start, end, result, periods and duration.

    Repeated period rows count once.  ``end_time`` is NULL while any period is
    open; ``result_state`` is the non-NULL state of the run, the latest
    period's when several differ.
    """
    has_state = F.col("result_state").isNotNull()
    runs = timeline.groupBy("workspace_id", kind.id_col, kind.run_col).agg(
        F.min("period_start_time").alias("start_time"),
        F.max("period_end_time").alias("_max_end"),
        F.count_if(F.col("period_end_time").isNull()).alias("_open"),
        F.max_by(
            F.when(has_state, F.col("result_state")),
            F.when(has_state, F.col("period_start_time")),
        ).alias("result_state"),
        F.count_distinct("period_start_time").alias("periods"),
    )
    end = F.when(F.col("_open") == 0, F.col("_max_end"))
    return runs.select(
        "workspace_id",
        kind.id_col,
        kind.run_col,
        "start_time",
        end.alias("end_time"),
        "result_state",
        "periods",
        _whole_seconds(end, F.col("start_time")).alias("duration_seconds"),
    )


def failure_rates(runs: DataFrame, kind: EntityKind, as_of: dt.datetime, lookback_days: int = 90) -> DataFrame:
    """Finished runs in the lookback window and the share that failed, per entity."""
    hi = _ts(as_of)
    lo = hi - F.expr(f"INTERVAL {lookback_days} DAYS")
    counted = runs.where(
        F.col("result_state").isNotNull() & (F.col("end_time") >= lo) & (F.col("end_time") < hi)
    )
    return counted.groupBy("workspace_id", kind.id_col).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("result_state").isin(list(kind.failed_states))).alias("failed"),
    ).withColumn("failure_rate", F.col("failed") / F.col("runs"))


def duration_percentiles(runs: DataFrame, kind: EntityKind, accuracy: int = 10_000) -> DataFrame:
    """Exact run count and approximate p50 / p95 duration per entity.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges
    sketches map-side, so a job with millions of runs never sorts them all;
    the rank error is at most ``n / accuracy``.
    """
    done = runs.where(F.col("duration_seconds").isNotNull())
    return done.groupBy("workspace_id", kind.id_col).agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx("duration_seconds", [0.5, 0.95], accuracy).alias("_p"),
    ).select(
        "workspace_id",
        kind.id_col,
        "runs",
        F.col("_p")[0].cast("bigint").alias("p50"),
        F.col("_p")[1].cast("bigint").alias("p95"),
    )


def max_successive_gap(df: DataFrame, group: list[str], ts_col: str, block_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Largest gap in microseconds between successive ``ts_col`` values per group.

    Values are cut into fixed time blocks: gaps inside a block come from a
    window over that block only, gaps across blocks from a window over the
    per-block minimum and maximum.  A group holding most rows is therefore
    still sorted in many small tasks.  Groups with one value give NULL.
    """
    blocked = df.select(*group, F.col(ts_col).alias("_t")).where(F.col("_t").isNotNull()).withColumn(
        "_b", F.floor(_micros("_t") / F.lit(block_micros))
    )
    in_block = Window.partitionBy(*group, "_b").orderBy("_t")
    inner = blocked.select(
        *group, "_b", (_micros("_t") - _micros(F.lag("_t").over(in_block))).alias("_gap")
    ).groupBy(*group, "_b").agg(F.max("_gap").alias("_inner"))
    bounds = blocked.groupBy(*group, "_b").agg(F.min("_t").alias("_lo"), F.max("_t").alias("_hi"))
    across = Window.partitionBy(*group).orderBy("_b")
    edges = bounds.select(
        *group, "_b", (_micros("_lo") - _micros(F.lag("_hi").over(across))).alias("_edge")
    )
    return (
        inner.join(edges, [*group, "_b"])
        .groupBy(*group)
        .agg(F.max(F.greatest("_inner", "_edge")).alias("max_gap_micros"))
    )


def cadence_gaps(runs: DataFrame, kind: EntityKind, as_of: dt.datetime) -> DataFrame:
    """Per entity: runs, first and last start, longest gap between starts, silence at ``as_of``."""
    group = ["workspace_id", kind.id_col]
    summary = runs.groupBy(*group).agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )
    gaps = max_successive_gap(runs, group, "start_time")
    return summary.join(gaps, group, "left").select(
        *group,
        "runs",
        "first_start",
        "last_start",
        F.floor(F.col("max_gap_micros") / F.lit(MICROS_PER_SECOND)).cast("bigint").alias("max_gap_seconds"),
        _whole_seconds(_ts(as_of), F.col("last_start")).alias("silent_seconds"),
    )


def orphans(history: DataFrame, timeline: DataFrame, kind: EntityKind) -> DataFrame:
    """Entities with runs but no history row at all (deleted definitions count as known)."""
    known = history.select("workspace_id", kind.id_col).distinct()
    return (
        timeline.join(known, ["workspace_id", kind.id_col], "left_anti")
        .groupBy("workspace_id", kind.id_col)
        .agg(
            F.count_distinct(kind.run_col).alias("runs"),
            F.max("period_start_time").alias("last_start"),
        )
        .select(
            F.lit(kind.entity_type).alias("entity_type"),
            "workspace_id",
            F.col(kind.id_col).alias("entity_id"),
            "runs",
            "last_start",
        )
    )


# ---------------------------------------------------------------------------
# Alerts


def _latest_periods(periods: DataFrame, kind: EntityKind, group: list[str]) -> DataFrame:
    """The period with the greatest start per group (ties broken by end, state, run id)."""
    order = F.struct(
        "period_start_time", "period_end_time", "result_state", F.col(kind.run_col)
    )
    return periods.groupBy(*group).agg(
        F.max_by(F.struct("result_state", "period_start_time", "period_end_time"), order).alias("_p")
    ).select(
        *group,
        F.col("_p.result_state").alias("result_state"),
        F.col("_p.period_start_time").alias("start_time"),
        F.col("_p.period_end_time").alias("end_time"),
    )


def _classify(latest: DataFrame, kind: EntityKind, as_of: Column, rules: AlertRules) -> DataFrame:
    """Alert reason of each entity's latest period, with the rule exclusions applied."""
    stale_at = as_of - F.expr(f"INTERVAL {rules.stale_after_hours} HOURS")
    slow_stale_at = as_of - F.expr(f"INTERVAL {rules.slow_stale_after_hours} HOURS")
    reason = (
        F.when(F.col("result_state").isin(list(kind.failed_states)), F.lit("FAILED"))
        .when(F.col("end_time") < stale_at, F.lit("STALE"))
    )
    name = F.lower(F.col("name"))

    def contains_any(markers: tuple[str, ...]) -> Column:
        cond = F.lit(False)
        for m in markers:
            cond = cond | F.coalesce(name.contains(m), F.lit(False))
        return cond

    slow = contains_any(rules.slow_cadence_markers)
    excluded = contains_any(rules.excluded_name_markers) | F.coalesce(
        F.col("tags")["dag"].isin(list(rules.excluded_dags)), F.lit(False)
    ) | F.coalesce(F.trim("entity_id").isin(list(rules.excluded_ids)), F.lit(False))
    classified = latest.withColumn("alert_reason", reason)
    keep = (
        F.col("alert_reason").isNotNull()
        & ~((F.col("alert_reason") == "STALE") & slow & (F.col("end_time") >= slow_stale_at))
        & ~excluded
    )
    return classified.where(keep)


def health_alerts(
    history: DataFrame,
    timeline: DataFrame,
    kind: EntityKind,
    as_of: dt.datetime,
    rules: AlertRules = AlertRules(),
) -> DataFrame:
    """Live entities whose latest recent run period failed or ended too long ago.

    With ``rules.include_open``, a run that has not ended can be the latest; it
    alerts only if it has failed.
    """
    at = _ts(as_of)
    defs = live_definitions(history, kind)
    seen = F.col("period_end_time") >= at - F.expr(f"INTERVAL {rules.lookback_days} DAYS")
    recent = timeline.where(
        (seen | F.col("period_end_time").isNull()) if rules.include_open else seen
    ).withColumnRenamed(kind.id_col, "entity_id")
    latest = _latest_periods(recent, kind, ["workspace_id", "entity_id"])
    joined = latest.join(defs, ["workspace_id", "entity_id"])
    return _classify(joined, kind, at, rules).select(
        "entity_type",
        "workspace_id",
        F.col("entity_id").alias("job_id"),
        F.col("name").alias("job_name"),
        "tags",
        "result_state",
        "start_time",
        "end_time",
        "alert_reason",
    )


def daily_alert_counts(
    history: DataFrame,
    timeline: DataFrame,
    kind: EntityKind,
    days: list[dt.date],
    rules: AlertRules = AlertRules(),
) -> DataFrame:
    """Failed and stale alert counts of the health check re-run at each midnight of ``days``.

    Only history rows before each midnight and periods ending before it are
    seen.  A period counts for the days whose midnight falls after its end and
    within the lookback, so each period is expanded to at most
    ``lookback_days`` report days instead of joining every period with every day.
    """
    first, last = min(days), max(days)
    defs = live_definitions_by_day(history, kind, days)
    end_day = utc_date("period_end_time")
    lo = F.greatest(F.date_add(end_day, 1), F.lit(first))
    # A midnight D sees the period while end >= D - lookback, i.e. D <= end + lookback.
    hi = F.least(F.date_add(end_day, rules.lookback_days), F.lit(last))
    periods = (
        timeline.where(F.col("period_end_time").isNotNull())
        .withColumnRenamed(kind.id_col, "entity_id")
        .where(lo <= hi)
        .select("*", F.explode(F.sequence(lo, hi)).alias("day"))
    )
    at = F.timestamp_micros(F.unix_date("day").cast("bigint") * F.lit(MICROS_PER_DAY))
    periods = periods.where(
        (F.col("period_end_time") < at)
        & (F.col("period_end_time") >= at - F.expr(f"INTERVAL {rules.lookback_days} DAYS"))
    )
    latest = _latest_periods(periods, kind, ["day", "workspace_id", "entity_id"])
    joined = latest.join(defs, ["day", "workspace_id", "entity_id"])
    alerts = _classify(joined, kind, at, rules)
    counts = alerts.groupBy("day").agg(
        F.count_if(F.col("alert_reason") == "FAILED").alias("failed"),
        F.count_if(F.col("alert_reason") == "STALE").alias("stale"),
    )
    calendar = history.sparkSession.createDataFrame([(d,) for d in days], "day date")
    return calendar.join(counts, "day", "left").select(
        "day",
        F.lit(kind.entity_type).alias("entity_type"),
        F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
        F.coalesce("stale", F.lit(0)).cast("bigint").alias("stale"),
    )


def alert_digest(alerts: DataFrame) -> DataFrame:
    """Per workspace with alerts: total, failed, stale, job and pipeline alert counts."""
    return alerts.groupBy("workspace_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("alert_reason") == "FAILED").alias("failed"),
        F.count_if(F.col("alert_reason") == "STALE").alias("stale"),
        F.count_if(F.col("entity_type") == "job").alias("jobs"),
        F.count_if(F.col("entity_type") == "pipeline").alias("pipelines"),
    )


def alert_notices(alerts: DataFrame) -> DataFrame:
    """One notice per workspace with alerts: a subject and a plain-text body.

    Body lines are ordered by alert reason, then job name.  A workspace's
    alerts are bounded by its number of defined jobs, so gathering them into
    one row per workspace is safe.
    """
    line = F.concat_ws(
        " | ",
        F.col("alert_reason"),
        F.coalesce(F.col("job_name"), F.lit("(unnamed)")),
        F.col("entity_type"),
        F.col("job_id"),
        F.coalesce(F.col("result_state"), F.lit("-")),
        F.coalesce(F.col("start_time").cast("string"), F.lit("-")),
        F.coalesce(F.col("end_time").cast("string"), F.lit("-")),
    )
    ordered = F.array_sort(
        F.collect_list(F.struct("alert_reason", F.coalesce("job_name", F.lit("")), line.alias("line")))
    )
    grouped = alerts.groupBy("workspace_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("alert_reason") == "FAILED").alias("failed"),
        F.count_if(F.col("alert_reason") == "STALE").alias("stale"),
        ordered.alias("_lines"),
    )
    return grouped.select(
        "workspace_id",
        F.format_string(
            "Job health: %d alerts (%d failed, %d stale) in workspace %s",
            "alerts", "failed", "stale", "workspace_id",
        ).alias("subject"),
        F.array_join(F.transform("_lines", lambda s: s["line"]), "\n").alias("body"),
    )


def notice_lines(alerts: DataFrame) -> DataFrame:
    """The alerts of each workspace as numbered lines, in the order in which its notice lists them."""
    own = Window.partitionBy("workspace_id")
    in_order = own.orderBy("alert_reason", "job_name", "job_id", "entity_type")
    minute = lambda time: F.concat(F.substring(format_utc(time), 1, 16), F.lit(" UTC"))
    return alerts.select(
        "workspace_id", F.row_number().over(in_order).cast("bigint").alias("line"), F.count(F.lit(1)).over(own).alias("alerts"),
        "entity_type", "job_name", "job_id", "alert_reason", "result_state",
        minute("start_time").alias("started"), F.coalesce(minute("end_time"), F.lit("Still running / never ran")).alias("ended"),
    )


def notices_of_lines(lines: DataFrame) -> DataFrame:
    """One notice (``workspace_id, subject, body``) per workspace with ``lines``."""
    text = F.concat_ws(" | ", "alert_reason", F.coalesce("job_name", F.lit("(unnamed)")), "entity_type", "job_id", F.coalesce("result_state", F.lit("-")), "started", "ended")
    body = F.array_join(F.array_sort(F.collect_list(F.struct("line", text.alias("text"))))["text"], "\n")
    return lines.groupBy("workspace_id").agg(F.max("alerts").alias("alerts"), body.alias("body")).select(
        "workspace_id", F.format_string("Job health: %d alerts in workspace %s", "alerts", "workspace_id").alias("subject"), "body"
    )


def send_notices(notices: DataFrame, send) -> None:
    """Call ``send(workspace_id, subject, body)`` once per notice, on the executors."""

    def _deliver(rows):
        for r in rows:
            send(r["workspace_id"], r["subject"], r["body"])

    notices.foreachPartition(_deliver)


def format_utc(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of an instant in UTC, whatever the session time zone."""
    micros = _micros(ts)
    sec_of_day = F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_SECOND)).cast("int")
    return F.concat(
        utc_date(ts).cast("string"),
        F.lit(" "),
        F.lpad(F.floor(sec_of_day / 3600).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.floor(F.pmod(sec_of_day, F.lit(3600)) / 60).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.pmod(sec_of_day, F.lit(60)).cast("string"), 2, "0"),
    )


def alerts_as_text(alerts: DataFrame) -> DataFrame:
    """Alert rows with every value rendered as text for a delimited report."""
    return alerts.select(
        "entity_type",
        "workspace_id",
        "job_id",
        "job_name",
        F.when(F.col("tags").isNotNull(), F.to_json("tags")).alias("tags"),
        "result_state",
        format_utc("start_time").alias("start_time"),
        format_utc("end_time").alias("end_time"),
        "alert_reason",
    )
