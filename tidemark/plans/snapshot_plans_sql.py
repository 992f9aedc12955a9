"""Reference SQL (DuckDB dialect) for :mod:`tidemark.plans.snapshot_plans`."""

SNAPSHOT_TABLE_STATS = """
SELECT table_schema, table_name, table_type,
  CASE WHEN data_length IS NOT NULL AND index_length IS NOT NULL
         THEN round_even((data_length + index_length) / 1048576.0, 2)
       WHEN table_rows IS NOT NULL THEN round_even(table_rows * 10240 / 1048576.0, 2) END AS size_mb,
  CASE WHEN data_length IS NOT NULL AND index_length IS NOT NULL THEN 'metadata'
       WHEN table_rows IS NOT NULL THEN 'count_fallback' ELSE 'unknown' END AS size_source
FROM source_tables
"""

SPLIT_COLUMN_SUGGEST = """
WITH c AS (
  SELECT *, lower(data_type) IN ('tinyint','smallint','mediumint','int','integer','bigint') AS q,
         count(*) FILTER (WHERE column_key = 'PRI') OVER (PARTITION BY table_schema, table_name) AS npri
  FROM source_columns
), t AS (
  SELECT *, CASE WHEN npri = 1 AND column_key = 'PRI' AND q THEN 1
                 WHEN q AND is_nullable = 'NO' AND column_key = 'UNI' THEN 2
                 WHEN q AND is_nullable = 'NO' AND column_key IN ('PRI','MUL') THEN 3 END AS tier
  FROM c
), r AS (
  SELECT *, row_number() OVER (PARTITION BY table_schema, table_name
                               ORDER BY tier NULLS LAST, ordinal_position, column_name) AS rn
  FROM t
)
SELECT table_schema, table_name, CASE WHEN tier IS NOT NULL THEN column_name END AS split_column, tier
FROM r WHERE rn = 1
"""

SNAPSHOT_LOAD_PLAN = f"""
WITH s AS ({SNAPSHOT_TABLE_STATS}), k AS ({SPLIT_COLUMN_SUGGEST})
SELECT s.table_schema, s.table_name, size_mb, size_source, split_column,
  CASE WHEN split_column IS NULL OR size_mb < 500 THEN 'DIRECT'
       WHEN size_mb IS NULL THEN 'PARTITIONED'
       WHEN size_mb >= 102400 THEN 'ROW_CHUNKED' ELSE 'PARTITIONED' END AS strategy,
  CASE WHEN split_column IS NULL OR size_mb < 500 THEN 1
       WHEN size_mb IS NULL THEN 16
       WHEN size_mb >= 102400 THEN 256
       ELSE CAST(ceil(greatest(16, floor(size_mb / 200)) / 16) * 16 AS INTEGER) END AS partitions,
  CASE WHEN split_column IS NOT NULL AND size_mb >= 102400 THEN CAST(ceil(size_mb / 51200) AS INTEGER)
       ELSE 1 END AS chunks
FROM s LEFT JOIN k USING (table_schema, table_name)
WHERE table_type = 'BASE TABLE'
"""

SNAPSHOT_MANIFEST = f"""
WITH k AS ({SPLIT_COLUMN_SUGGEST}),
p AS (
  SELECT table_schema, table_name, string_agg(column_name, ',' ORDER BY ordinal_position, column_name) AS pk
  FROM source_columns WHERE column_key = 'PRI' GROUP BY ALL
)
SELECT split_part(lower(trim(t.table_name)), '_', 1) AS module,
       t.table_schema AS source_schema, t.table_name AS source_table,
       pk AS primary_column, coalesce(split_column, 'id') AS partition_column,
       '_historical_' || lower(trim(t.table_name)) AS target_table
FROM source_tables t JOIN p USING (table_schema, table_name)
LEFT JOIN k USING (table_schema, table_name)
WHERE table_type = 'BASE TABLE'
"""

SOURCE_SIZE_BY_SCHEMA = f"""
WITH p AS ({SNAPSHOT_LOAD_PLAN})
SELECT t.table_schema,
  count(*) FILTER (WHERE t.table_type = 'BASE TABLE') AS base_tables,
  count(*) FILTER (WHERE t.table_type = 'VIEW') AS views,
  coalesce(sum(p.size_mb), 0) AS total_mb,
  count(*) FILTER (WHERE t.table_type = 'BASE TABLE' AND p.size_mb IS NULL) AS unknown_size,
  count(*) FILTER (WHERE strategy = 'DIRECT') AS direct,
  count(*) FILTER (WHERE strategy = 'PARTITIONED') AS partitioned,
  count(*) FILTER (WHERE strategy = 'ROW_CHUNKED') AS row_chunked
FROM source_tables t LEFT JOIN p USING (table_schema, table_name)
GROUP BY t.table_schema
"""

CHUNK_KEY_RANGES = """
WITH b AS (SELECT min(id) AS lo, max(id) AS hi FROM accounts),
w AS (SELECT lo, hi, CAST(ceil((hi - lo + 1) / 3.0) AS BIGINT) AS w FROM b WHERE lo IS NOT NULL),
c AS (
  SELECT CAST(i AS INTEGER) AS chunk, lo + i * w AS lower, least(lo + i * w + w - 1, hi) AS upper
  FROM w, range(3) r(i) WHERE lo + i * w <= hi
)
SELECT chunk, lower, upper, (SELECT count(*) FROM accounts a WHERE a.id BETWEEN c.lower AND c.upper) AS rows
FROM c
"""

SOURCE_KEY_BOUNDS = """
SELECT 'accounts' AS table_name, 'id' AS column_name, min(id) AS lower, max(id) AS upper, count(*) AS rows
FROM accounts
UNION ALL
SELECT 'change_records', 'offset', min("offset"), max("offset"), count(*) FROM change_records
"""

TABLE_AUDIT = """
SELECT 'accounts' AS table_name, true AS present, (SELECT count(*) FROM accounts) AS rows
UNION ALL SELECT 'change_records', true, (SELECT count(*) FROM change_records)
UNION ALL SELECT 'job_runs', true, (SELECT count(*) FROM job_runs)
UNION ALL SELECT 'topic_routes', true, (SELECT count(*) FROM topic_routes)
UNION ALL SELECT 'ledger_archive', false, NULL
"""

LOAD_SELECTOR_PREVIEW = f"""
WITH m AS ({SNAPSHOT_MANIFEST}),
ends AS (SELECT lower(max(target_table)) AS last, lower(min(target_table)) AS first FROM m),
s AS (SELECT unnest(['everything', 'module', 'list', 'unset']) AS selector)
SELECT selector, source_schema, source_table, target_table
FROM m, ends, s
WHERE selector IN ('everything', 'unset')
   OR selector = 'module' AND lower(module) = 'tmp'
   OR selector = 'list' AND lower(target_table) IN (last, first)
"""
