"""Reference SQL (DuckDB dialect) for the job health jobs.

Each constant states, in plain SQL over the lake tables registered as views,
what the matching job in :mod:`tidemark.plans.job_health` returns at the
check time 2026-07-01 00:00 UTC.  The tests run both and compare.
"""

CHECK = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"

LIVE_ENTITIES = """
WITH h AS (
  SELECT 'job' AS entity_type, workspace_id, job_id AS entity_id, name, tags, change_time, delete_time
  FROM job_history
  UNION ALL
  SELECT 'pipeline', workspace_id, pipeline_id, name, tags, change_time, delete_time FROM flow_history
), latest AS (
  SELECT *, rank() OVER (PARTITION BY entity_type, workspace_id, entity_id ORDER BY change_time DESC) AS r
  FROM h
), pick AS (
  SELECT *, row_number() OVER (
    PARTITION BY entity_type, workspace_id, entity_id ORDER BY (delete_time IS NULL) DESC) AS k
  FROM latest WHERE r = 1
)
SELECT entity_type, workspace_id, entity_id, name, tags, change_time
FROM pick WHERE k = 1 AND delete_time IS NULL
"""

HEALTH_ALERTS = f"""
WITH defs AS ({LIVE_ENTITIES}),
t AS (
  SELECT 'job' AS entity_type, workspace_id, job_id AS entity_id, run_id, result_state,
         period_start_time, period_end_time FROM job_runs
  UNION ALL
  SELECT 'pipeline', workspace_id, pipeline_id, update_id, result_state,
         period_start_time, period_end_time FROM flow_updates
), recent AS (
  SELECT *, row_number() OVER (
    PARTITION BY entity_type, workspace_id, entity_id
    ORDER BY period_start_time DESC, period_end_time DESC, result_state DESC, run_id DESC) AS rn
  FROM t WHERE period_end_time >= {CHECK} - INTERVAL 90 DAY
), c AS (
  SELECT l.entity_type, l.workspace_id, l.entity_id AS job_id, d.name AS job_name, d.tags,
         l.result_state, l.period_start_time AS start_time, l.period_end_time AS end_time,
         CASE
           WHEN (l.entity_type = 'job' AND l.result_state IN ('FAILED', 'TIMEDOUT', 'ERROR'))
             OR (l.entity_type = 'pipeline' AND l.result_state IN ('FAILED', 'CANCELED')) THEN 'FAILED'
           WHEN l.period_end_time < {CHECK} - INTERVAL 2 HOUR THEN 'STALE'
         END AS alert_reason
  FROM recent l
  JOIN defs d USING (entity_type, workspace_id, entity_id)
  WHERE l.rn = 1
)
SELECT * FROM c
WHERE alert_reason IS NOT NULL
  AND NOT (alert_reason = 'STALE'
           AND coalesce(contains(lower(job_name), 'recon') OR contains(lower(job_name), 'org_aggregated_data'), false)
           AND end_time >= {CHECK} - INTERVAL 24 HOUR)
  AND NOT coalesce(contains(lower(job_name), 'historical'), false)
  AND NOT coalesce(tags['dag'] = 'backfill', false)
"""

ALERT_DIGEST = f"""
SELECT workspace_id, count(*) AS alerts,
       count(*) FILTER (WHERE alert_reason = 'FAILED') AS failed,
       count(*) FILTER (WHERE alert_reason = 'STALE') AS stale,
       count(*) FILTER (WHERE entity_type = 'job') AS jobs,
       count(*) FILTER (WHERE entity_type = 'pipeline') AS pipelines
FROM ({HEALTH_ALERTS}) a
GROUP BY workspace_id
"""


def _stitched(table: str, id_col: str, run_col: str) -> str:
    return f"""
WITH d AS (SELECT DISTINCT * FROM {table}),
s AS (
  SELECT workspace_id, {id_col}, {run_col},
         min(period_start_time) AS start_time,
         CASE WHEN count(*) FILTER (WHERE period_end_time IS NULL) = 0 THEN max(period_end_time) END AS end_time,
         arg_max(result_state, period_start_time) FILTER (WHERE result_state IS NOT NULL) AS result_state,
         count(DISTINCT period_start_time) AS periods
  FROM d GROUP BY ALL
)
SELECT *, CAST(floor((epoch_us(end_time) - epoch_us(start_time)) / 1000000) AS BIGINT) AS duration_seconds
FROM s
"""


JOB_RUN_DURATIONS = _stitched("job_runs", "job_id", "run_id")
FLOW_UPDATE_DURATIONS = _stitched("flow_updates", "pipeline_id", "update_id")

JOB_FAILURE_RATE = f"""
SELECT workspace_id, job_id, count(*) AS runs,
       count(*) FILTER (WHERE result_state IN ('FAILED', 'TIMEDOUT', 'ERROR')) AS failed,
       count(*) FILTER (WHERE result_state IN ('FAILED', 'TIMEDOUT', 'ERROR')) / count(*) AS failure_rate
FROM ({JOB_RUN_DURATIONS}) r
WHERE result_state IS NOT NULL AND end_time >= {CHECK} - INTERVAL 90 DAY AND end_time < {CHECK}
GROUP BY ALL
"""

JOB_CADENCE_GAPS = f"""
WITH r AS ({JOB_RUN_DURATIONS}),
g AS (
  SELECT *, epoch_us(start_time) - epoch_us(lag(start_time) OVER (
    PARTITION BY workspace_id, job_id ORDER BY start_time)) AS gap
  FROM r
)
SELECT workspace_id, job_id, count(*) AS runs, min(start_time) AS first_start, max(start_time) AS last_start,
       CAST(floor(max(gap) / 1000000) AS BIGINT) AS max_gap_seconds,
       CAST(floor((epoch_us({CHECK}) - epoch_us(max(start_time))) / 1000000) AS BIGINT) AS silent_seconds
FROM g GROUP BY ALL
"""

ORPHAN_RUNS = """
SELECT 'job' AS entity_type, workspace_id, job_id AS entity_id, count(DISTINCT run_id) AS runs,
       max(period_start_time) AS last_start
FROM job_runs r
WHERE NOT EXISTS (SELECT 1 FROM job_history h WHERE h.workspace_id = r.workspace_id AND h.job_id = r.job_id)
GROUP BY ALL
UNION ALL
SELECT 'pipeline', workspace_id, pipeline_id, count(DISTINCT update_id), max(period_start_time)
FROM flow_updates r
WHERE NOT EXISTS (SELECT 1 FROM flow_history h
                  WHERE h.workspace_id = r.workspace_id AND h.pipeline_id = r.pipeline_id)
GROUP BY ALL
"""

DAILY_ALERT_TREND = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day, CAST(d AS TIMESTAMPTZ) AS at_ts
  FROM generate_series(TIMESTAMPTZ '2026-06-02 00:00:00+00', TIMESTAMPTZ '2026-07-01 00:00:00+00',
                       INTERVAL 1 DAY) g(d)
), h AS (
  SELECT 'job' AS entity_type, workspace_id, job_id AS entity_id, name, tags, change_time, delete_time
  FROM job_history
  UNION ALL
  SELECT 'pipeline', workspace_id, pipeline_id, name, tags, change_time, delete_time FROM flow_history
), hl AS (
  SELECT days.day, days.at_ts, h.*,
         rank() OVER (PARTITION BY days.day, entity_type, workspace_id, entity_id ORDER BY change_time DESC) AS r
  FROM days JOIN h ON h.change_time < days.at_ts
), defs AS (
  SELECT *, row_number() OVER (
    PARTITION BY day, entity_type, workspace_id, entity_id ORDER BY (delete_time IS NULL) DESC) AS k
  FROM hl WHERE r = 1
), t AS (
  SELECT 'job' AS entity_type, workspace_id, job_id AS entity_id, run_id, result_state,
         period_start_time, period_end_time FROM job_runs
  UNION ALL
  SELECT 'pipeline', workspace_id, pipeline_id, update_id, result_state,
         period_start_time, period_end_time FROM flow_updates
), recent AS (
  SELECT days.day, days.at_ts, t.*, row_number() OVER (
    PARTITION BY days.day, entity_type, workspace_id, entity_id
    ORDER BY period_start_time DESC, period_end_time DESC, result_state DESC, run_id DESC) AS rn
  FROM days JOIN t ON t.period_end_time < days.at_ts AND t.period_end_time >= days.at_ts - INTERVAL 90 DAY
), c AS (
  SELECT l.day, l.at_ts, l.entity_type, d.name AS job_name, d.tags, l.period_end_time AS end_time,
         CASE
           WHEN (l.entity_type = 'job' AND l.result_state IN ('FAILED', 'TIMEDOUT', 'ERROR'))
             OR (l.entity_type = 'pipeline' AND l.result_state IN ('FAILED', 'CANCELED')) THEN 'FAILED'
           WHEN l.period_end_time < l.at_ts - INTERVAL 2 HOUR THEN 'STALE'
         END AS alert_reason
  FROM recent l
  JOIN defs d ON d.day = l.day AND d.entity_type = l.entity_type AND d.workspace_id = l.workspace_id
             AND d.entity_id = l.entity_id AND d.k = 1 AND d.delete_time IS NULL
  WHERE l.rn = 1
), a AS (
  SELECT * FROM c
  WHERE alert_reason IS NOT NULL
    AND NOT (alert_reason = 'STALE'
             AND coalesce(contains(lower(job_name), 'recon') OR contains(lower(job_name), 'org_aggregated_data'), false)
             AND end_time >= at_ts - INTERVAL 24 HOUR)
    AND NOT coalesce(contains(lower(job_name), 'historical'), false)
    AND NOT coalesce(tags['dag'] = 'backfill', false)
), grid AS (
  SELECT day, entity_type FROM days CROSS JOIN (VALUES ('job'), ('pipeline')) e(entity_type)
)
SELECT g.day, g.entity_type,
       count(a.alert_reason) FILTER (WHERE a.alert_reason = 'FAILED') AS failed,
       count(a.alert_reason) FILTER (WHERE a.alert_reason = 'STALE') AS stale
FROM grid g LEFT JOIN a ON a.day = g.day AND a.entity_type = g.entity_type
GROUP BY ALL
"""
