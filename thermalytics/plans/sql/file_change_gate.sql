-- Landing files of at least 5 MiB whose content differs from every hash of their last run.
WITH l AS (SELECT path, content_md5, timezone('UTC', processed_at) AS processed_at FROM ingest_ledger),
last AS (SELECT path, max(processed_at) AS last_processed_at FROM l GROUP BY path)
SELECT f.path, f.size_bytes, f.content_md5, last.last_processed_at
FROM log_files f LEFT JOIN last USING (path)
WHERE f.size_bytes >= 5242880
  AND NOT EXISTS (SELECT 1 FROM l WHERE l.path = f.path AND l.processed_at = last.last_processed_at AND l.content_md5 = f.content_md5)
