"""Reference SQL (DuckDB dialect) for :mod:`tidemark.plans.tenant_exports`."""

TENANT_EXPORT_ACCOUNTS = "SELECT * FROM accounts WHERE org_id = 'org-00017'"

# Change-log rows of the accounts topic with the integral id of their payload
# (``before`` for deletes, else ``after``); rows without an op give NULL.
_CHANGE_IDS = """
SELECT c.*, CASE WHEN json_type(p, '$.id') IN ('BIGINT', 'UBIGINT')
                 THEN TRY_CAST(json_extract_string(p, '$.id') AS BIGINT) END AS cid
FROM (
  SELECT *, CASE WHEN json_extract_string(value, '$.op') = 'd' THEN json_extract(value, '$.before')
                 ELSE json_extract(value, '$.after') END AS p
  FROM change_records
  WHERE topic = 'lake.core.accounts' AND json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_extract_string(value, '$.op') IS NOT NULL
) c
"""

TENANT_EXPORT_CHANGES = f"""
SELECT key, value, topic, partition, "offset", timestamp, batch_id, 'org-00017' AS org_id
FROM ({_CHANGE_IDS})
WHERE cid IN (SELECT id FROM accounts WHERE org_id = 'org-00017')
"""

TENANT_EXPORT_SHARED = """
SELECT schema_name, table_name, target_table_prefix, config_order, 'org-00017' AS org_id FROM topic_routes
"""

TENANT_COLUMN_DETECT = """
WITH c AS (
  SELECT table_schema, table_name,
         min(CASE column_name WHEN 'org_id' THEN 1 WHEN 'ORG_ID' THEN 2
                              WHEN 'tenant_org_id' THEN 3 WHEN 'TENANT_ORG_ID' THEN 4 END) AS r
  FROM source_columns GROUP BY ALL
)
SELECT table_schema, table_name,
       ['org_id', 'ORG_ID', 'tenant_org_id', 'TENANT_ORG_ID'][r] AS tenant_column,
       CASE WHEN r IS NULL THEN 'mapping' ELSE 'tenant_column' END AS strategy
FROM c
"""

TENANT_ROW_COUNTS = """
WITH m AS (
  SELECT topic, partition, "offset", min(batch_id) AS b FROM change_records
  WHERE topic = 'lake.core.accounts' AND json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_extract_string(value, '$.op') IS NOT NULL
  GROUP BY ALL
), d AS (
  SELECT DISTINCT c.topic, c.partition, c."offset",
         CASE WHEN json_extract_string(value, '$.op') = 'd' THEN json_extract_string(value, '$.before.org_id')
              ELSE json_extract_string(value, '$.after.org_id') END AS org_id
  FROM change_records c JOIN m ON c.topic = m.topic AND c.partition = m.partition
                             AND c."offset" = m."offset" AND c.batch_id = m.b
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_extract_string(value, '$.op') IS NOT NULL
)
SELECT 'accounts' AS table_name, org_id, count(*) AS rows FROM accounts GROUP BY org_id
UNION ALL
SELECT 'changes', org_id, count(*) FROM d GROUP BY org_id
"""

ACTIVE_ACCOUNT_COUNT = """
SELECT org_id, count(*) FILTER (WHERE active) AS active_rows, count(*) FILTER (WHERE NOT active) AS inactive_rows,
       count(*) FILTER (WHERE active IS NULL) AS unknown_rows
FROM accounts GROUP BY org_id
"""

CLEAN_ACCOUNT_TEXT = """
SELECT id, regexp_replace(org_id, '[\\x00-\\x1F\\x7F-\\x9F]', '', 'g') AS org_id,
       regexp_replace(name, '[\\x00-\\x1F\\x7F-\\x9F]', '', 'g') AS name, amount, active, born, updated,
       regexp_replace(description, '[\\x00-\\x1F\\x7F-\\x9F]', '', 'g') AS description
FROM accounts
"""

TENANT_LEAK_CHECK = f"""
SELECT 'accounts' AS table_name, count(*) AS expected, count(*) AS exported, 0 AS "foreign"
FROM ({TENANT_EXPORT_ACCOUNTS})
UNION ALL
SELECT 'change_records', count(*), count(*), 0 FROM ({TENANT_EXPORT_CHANGES})
"""

TENANT_EXPORT = f"""
SELECT 'accounts' AS table_name, 'ACCOUNTS' AS dest_table, 'tenant_column' AS strategy,
       (SELECT count(*) FROM ({TENANT_EXPORT_ACCOUNTS})) AS rows, 'success' AS status
UNION ALL
SELECT 'change_records', 'CHANGE_RECORDS', 'mapping', (SELECT count(*) FROM ({TENANT_EXPORT_CHANGES})), 'success'
UNION ALL
SELECT 'topic_routes', 'TOPIC_ROUTES', 'shared', (SELECT count(*) FROM topic_routes), 'success'
"""
