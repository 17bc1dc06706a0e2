-- One current entry per file from the ingest ledger (repeated rows are one run).
WITH runs AS (SELECT DISTINCT path, content_md5, timezone('UTC', processed_at) AS processed_at, s3_key, records, scenario FROM ingest_ledger),
r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY processed_at DESC, content_md5 DESC, s3_key DESC) AS k FROM runs)
SELECT path, CAST(count(*) AS BIGINT) AS runs, CAST(sum(records) AS BIGINT) AS total_records, max(processed_at) AS last_processed_at,
  any_value(content_md5) FILTER (WHERE k = 1) AS last_md5, any_value(s3_key) FILTER (WHERE k = 1) AS last_s3_key,
  any_value(scenario) FILTER (WHERE k = 1) AS last_scenario
FROM r GROUP BY path
