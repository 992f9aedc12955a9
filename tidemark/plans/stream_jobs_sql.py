"""Reference SQL (DuckDB dialect) for the final results of :mod:`tidemark.plans.stream_jobs`."""

CDC_LAND_BRONZE = "SELECT key, value, topic, partition, \"offset\", timestamp, batch_id FROM change_records"

TOPIC_HOURLY_VOLUME = """
WITH c AS (
  SELECT topic, partition, "offset", time_bucket(INTERVAL 1 HOUR, timestamp) AS window_start, batch_id,
         value IS NULL AS tombstone,
         coalesce(CASE WHEN json_valid(value) THEN json_extract_string(value, '$.op') = 'd' END, false) AS del
  FROM change_records
), m AS (
  SELECT *, row_number() OVER (PARTITION BY topic, partition, "offset", window_start
                               ORDER BY batch_id, tombstone, del) AS rn
  FROM c
)
SELECT topic, window_start, count(*) AS messages, count(*) FILTER (WHERE tombstone) AS tombstones,
       count(*) FILTER (WHERE del) AS deletes
FROM m WHERE rn = 1 GROUP BY ALL
"""

BRONZE_DEDUP_STREAM = """
SELECT key, value, topic, partition, "offset", timestamp, batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, partition, "offset" ORDER BY batch_id) AS rn FROM change_records
) WHERE rn = 1
"""
