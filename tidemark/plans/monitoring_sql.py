"""Reference SQL (DuckDB dialect) for the offset-poll audits of :mod:`tidemark.plans.monitoring`."""

POLL_GAP_AUDIT = """
WITH p AS (
  SELECT DISTINCT topic, partition, curr_offset, floor(epoch_us(recorded_at) / 600000000) AS slot
  FROM offset_polls
), total AS (SELECT count(DISTINCT slot) AS n FROM p)
SELECT topic, partition, count(DISTINCT slot) AS polls_seen,
       (SELECT n FROM total) - count(DISTINCT slot) AS polls_missing,
       count(DISTINCT slot) FILTER (WHERE curr_offset IS NULL) AS null_reads
FROM p GROUP BY topic, partition
"""

OFFSET_RESET_EVENTS = """
WITH r AS (
  SELECT DISTINCT topic, partition, curr_offset, recorded_at FROM offset_polls WHERE curr_offset IS NOT NULL
), l AS (
  SELECT *, lag(curr_offset) OVER (PARTITION BY topic, partition ORDER BY recorded_at) AS previous_offset FROM r
)
SELECT topic, partition, recorded_at, previous_offset, curr_offset FROM l WHERE curr_offset < previous_offset
"""

PARTITION_ACTIVITY_HOURLY = """
WITH r AS (
  SELECT DISTINCT topic, partition, curr_offset, recorded_at FROM offset_polls WHERE curr_offset IS NOT NULL
), g AS (
  SELECT topic, partition, date_trunc('hour', recorded_at) AS hour_start,
         curr_offset - lag(curr_offset) OVER (PARTITION BY topic, partition ORDER BY recorded_at) AS growth
  FROM r
)
SELECT topic, partition, hour_start, sum(greatest(growth, 0)) AS messages
FROM g WHERE growth IS NOT NULL GROUP BY ALL
"""

SELECT_TOPICS_FOR_RUN = """
SELECT DISTINCT 'continuous' AS mode, topic, target_table FROM ingestion_state WHERE priority = 1
UNION
SELECT DISTINCT 'catch_up', topic, target_table FROM ingestion_state WHERE priority = 2 AND idle_time = 0
"""
