"""Reference SQL (DuckDB dialect) for the raw-log jobs of :mod:`tidemark.plans.cdc_jobs`."""

# Parsed changes: rows whose value is a JSON object with a non-NULL op, with the
# payload (``before`` for deletes, else ``after``) and its integral id.
_PARSED = """
SELECT topic, partition, "offset", batch_id, op,
       CASE WHEN json_type(p, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(p, '$.id') AS BIGINT) END AS id
FROM (
  SELECT *, json_extract_string(value, '$.op') AS op,
         CASE WHEN json_extract_string(value, '$.op') = 'd' THEN json_extract(value, '$.before')
              ELSE json_extract(value, '$.after') END AS p
  FROM change_records
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_extract_string(value, '$.op') IS NOT NULL
)
"""

BRONZE_REPLAY_AUDIT = """
SELECT topic, partition, "offset", count(*) AS copies, count(DISTINCT batch_id) AS batches,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM change_records GROUP BY ALL HAVING count(*) > 1
"""

BRONZE_BATCH_SLICE = """
SELECT key, value, topic, partition, "offset", timestamp, batch_id FROM change_records
WHERE topic = 'lake.core.accounts' AND batch_id = 1781092800
"""

LANDED_HIGH_WATERMARKS = """
SELECT topic, partition, max("offset") + 1 AS next_offset, count(DISTINCT "offset") AS messages,
       max(timestamp) AS last_timestamp
FROM change_records GROUP BY ALL
"""

_TOPICS_PARTS = """
SELECT topic, CASE WHEN len(string_split(topic, '.')) = 3 THEN string_split(topic, '.') END AS parts FROM t
"""

TOPIC_PARTS = f"""
WITH t AS (
  SELECT DISTINCT topic FROM (
    SELECT topic FROM change_records UNION ALL SELECT topic FROM offset_polls UNION ALL SELECT topic FROM ingestion_state
  ) WHERE topic IS NOT NULL
), s AS ({_TOPICS_PARTS})
SELECT topic, parts[1] AS connector, parts[2] AS schema_name, parts[3] AS table_name FROM s
"""

TOPIC_ROUTING = f"""
WITH t AS (
  SELECT DISTINCT topic FROM (SELECT topic FROM change_records UNION ALL SELECT topic FROM offset_polls)
  WHERE topic IS NOT NULL
), s AS ({_TOPICS_PARTS}),
r AS (SELECT schema_name, table_name, arg_max(target_table_prefix, config_order) AS prefix FROM topic_routes GROUP BY ALL)
SELECT topic, coalesce(r.prefix || '_' || parts[3], 'unknown') AS target_table
FROM s LEFT JOIN r ON r.schema_name = parts[2] AND r.table_name = parts[3]
"""

PARTITION_SKEW = """
WITH m AS (SELECT DISTINCT topic, partition, "offset" FROM change_records),
p AS (SELECT topic, partition, count(*) AS c FROM m GROUP BY ALL)
SELECT topic, count(*) AS partitions, sum(c) AS messages, max(c) AS max_partition_messages,
       max(c) / (sum(c) / count(*)) AS skew
FROM p GROUP BY topic
"""

CDC_BATCH_METRICS = f"""
WITH b AS (SELECT topic, batch_id, count(*) AS raw_rows FROM change_records GROUP BY ALL),
i AS ({_PARSED}),
p AS (
  SELECT topic, batch_id, count(*) AS parsed_rows,
         count(DISTINCT id) FILTER (WHERE op <> 'd') AS upsert_keys,
         count(DISTINCT id) FILTER (WHERE op = 'd') AS delete_keys
  FROM i GROUP BY ALL
)
SELECT b.topic, b.batch_id, raw_rows, coalesce(parsed_rows, 0) AS parsed_rows,
       coalesce(upsert_keys, 0) AS upsert_keys, coalesce(delete_keys, 0) AS delete_keys
FROM b LEFT JOIN p USING (topic, batch_id)
"""

KEY_CHANGE_TOPK = f"""
WITH i AS ({_PARSED}),
m AS (SELECT DISTINCT topic, partition, "offset", id FROM i WHERE id IS NOT NULL),
k AS (SELECT topic, id, count(*) AS changes FROM m GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY changes DESC, id) AS rank FROM k)
SELECT topic, CAST(rank AS INTEGER) AS rank, id, changes FROM r WHERE rank <= 10
"""

COMPACT_BRONZE = 'SELECT key, value, topic, partition, "offset", timestamp, batch_id FROM change_records'

LATE_ARRIVAL_REPORT = """
WITH m AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM change_records),
w AS (
  SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM m
)
SELECT topic, partition, "offset", timestamp,
       CAST(floor((epoch_us(prior_max) - epoch_us(timestamp)) / 1000000) AS BIGINT) AS lateness_seconds
FROM w WHERE epoch_us(prior_max) - epoch_us(timestamp) > 3600000000
"""

# Exact distinct ids per topic and UTC day, the figure the approximate count estimates.
EXACT_DISTINCT_KEYS_DAILY = f"""
WITH i AS ({_PARSED.replace('SELECT topic, partition, "offset", batch_id, op,', 'SELECT topic, partition, "offset", batch_id, op, CAST(timestamp AS DATE) AS day,')})
SELECT topic, day, count(DISTINCT id) AS exact_keys FROM i WHERE id IS NOT NULL GROUP BY ALL
"""

LANDING_DELAY_DAILY = """
WITH m AS (
  SELECT topic, min(batch_id) AS batch_id, arg_min(timestamp, batch_id) AS ts FROM change_records GROUP BY topic, partition, "offset"
), d AS (
  SELECT topic, CAST(ts AS DATE) AS day, CAST(floor((batch_id * 1000000 - epoch_us(ts)) / 1000000.0) AS BIGINT) AS seconds FROM m
), r AS (
  SELECT *, row_number() OVER (PARTITION BY topic, day ORDER BY seconds) AS rank, count(*) OVER (PARTITION BY topic, day) AS n FROM d
)
SELECT topic, day, max(n) AS messages, max(seconds) FILTER (WHERE rank = (n + 1) // 2) AS p50_seconds,
       max(seconds) FILTER (WHERE rank = (95 * n + 99) // 100) AS p95_seconds, max(seconds) AS max_seconds
FROM r GROUP BY topic, day
"""

TOPIC_SUBSCRIPTIONS = """
WITH r AS (
  SELECT CASE schema_name WHEN 'entity-registry' THEN 'ereg' WHEN 'ledgerx' THEN 'lgx' ELSE 'lake' END || '.' || schema_name || '.' || table_name AS topic,
         config_order, target_table_prefix || '_' || table_name AS target_table
  FROM topic_routes
), w AS (
  SELECT topic, target_table FROM r QUALIFY row_number() OVER (PARTITION BY topic ORDER BY config_order DESC, target_table DESC) = 1
), m AS (
  SELECT topic, count(*) AS messages FROM (SELECT DISTINCT topic, partition, "offset" FROM change_records) GROUP BY topic
)
SELECT topic, w.topic IS NOT NULL AS subscribe, target_table, coalesce(messages, 0) AS messages,
       CASE WHEN w.topic IS NULL THEN 'unrouted' WHEN messages IS NULL THEN 'silent' ELSE 'active' END AS status
FROM w FULL JOIN m USING (topic)
"""
