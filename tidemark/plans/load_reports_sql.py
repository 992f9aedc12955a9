"""Reference SQL (DuckDB dialect) for :mod:`tidemark.plans.load_reports`."""

LATEST_LOAD_STATUS = """
WITH r AS (
  SELECT project, load_type, table_name, CAST(run_stat_ts AS DATE) AS day, status, run_stat_ts,
         row_number() OVER (PARTITION BY project, load_type, table_name, CAST(run_stat_ts AS DATE)
                            ORDER BY run_stat_ts DESC, status DESC NULLS LAST) AS rn
  FROM load_log
)
SELECT project, load_type, table_name, day, status, run_stat_ts FROM r WHERE rn = 1
"""

LOAD_RUN_SUMMARY = f"""
WITH l AS ({LATEST_LOAD_STATUS}),
f AS (
  SELECT *, coalesce(status IN ('success', 'Optimization Process Completed'), false) AS ok FROM l
)
SELECT project, load_type, day, count(*) AS tables, count(*) FILTER (WHERE ok) AS succeeded,
       count(*) FILTER (WHERE NOT ok) AS failed,
       coalesce(list_sort(list_distinct(list(table_name) FILTER (WHERE NOT ok))), []) AS failed_tables
FROM f GROUP BY ALL
"""

PENDING_LOADS_TODAY = """
WITH s AS (
  SELECT * FROM load_log WHERE project = 'ingest_core' AND load_type = 'data_load'
), t AS (
  SELECT * FROM s WHERE CAST(run_stat_ts AS DATE) = DATE '2026-06-30'
), newest AS (
  SELECT * FROM t WHERE (table_name, run_stat_ts) IN (SELECT table_name, max(run_stat_ts) FROM t GROUP BY 1)
), complete AS (
  SELECT DISTINCT table_name FROM newest WHERE status IN ('success', 'Optimization Process Completed')
)
SELECT DISTINCT table_name FROM s WHERE table_name NOT IN (SELECT table_name FROM complete)
"""

LOAD_FRESHNESS = f"""
WITH d AS (SELECT * FROM load_log WHERE load_type = 'data_load'),
l AS ({LATEST_LOAD_STATUS.replace("FROM load_log", "FROM load_log WHERE load_type = 'data_load'")}),
last AS (
  SELECT project, table_name, max(run_stat_ts) FILTER (WHERE status = 'success') AS last_success
  FROM d GROUP BY ALL
), fd AS (
  SELECT project, table_name, count(DISTINCT day) AS failed_days FROM l WHERE status = 'failed' GROUP BY ALL
)
SELECT last.project, last.table_name, last_success,
       (epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(last_success)) / 3600000000.0 AS hours_since,
       coalesce(failed_days, 0) AS failed_days
FROM last LEFT JOIN fd USING (project, table_name)
"""

CONTROL_LAUNCH = """
WITH entry AS (
  SELECT * FROM load_control WHERE is_active = 'Y' AND trim(script_path) NOT IN ('', 'null')
), candidate AS (
  SELECT DISTINCT src_sys_cd, load_group, project, 'data_load' AS job_type, table_name,
         replace(script_path, 'notebook://', '') AS script
  FROM entry
  UNION ALL
  SELECT DISTINCT src_sys_cd, load_group, project, 'optimize', table_name, NULL
  FROM entry WHERE lower(optimize_flag) = 'true' AND lower(vacuum_flag) = 'true'
), today AS (
  SELECT *, rank() OVER (PARTITION BY project, load_type, table_name ORDER BY run_stat_ts DESC) AS age
  FROM load_log WHERE CAST(run_stat_ts AS DATE) = DATE '2026-06-30'
)
SELECT * FROM candidate c WHERE NOT EXISTS (
  SELECT 1 FROM today t
  WHERE t.age = 1 AND t.project = c.project AND t.load_type = c.job_type AND t.table_name = c.table_name
    AND (t.status = 'Optimization Process Completed' OR (t.load_type = 'data_load' AND t.status = 'success'))
)
"""
