-- Files the uploader sends at 2024-02-01 00:00 UTC: new, changed, or not uploaded for 5 minutes.
WITH f AS (SELECT path, content_md5 FROM log_files WHERE timezone('UTC', modified_at) <= TIMESTAMP '2024-02-01 00:00:00'),
l AS (SELECT path, content_md5, timezone('UTC', processed_at) AS processed_at FROM ingest_ledger
      WHERE timezone('UTC', processed_at) <= TIMESTAMP '2024-02-01 00:00:00'),
last AS (SELECT path, max(processed_at) AS at FROM l GROUP BY path),
r AS (
  SELECT f.path, CASE
    WHEN last.at IS NULL THEN 'new'
    WHEN NOT EXISTS (SELECT 1 FROM l WHERE l.path = f.path AND l.processed_at = last.at AND l.content_md5 = f.content_md5) THEN 'changed'
    WHEN last.at <= TIMESTAMP '2024-02-01 00:00:00' - INTERVAL 5 MINUTE THEN 'stale' END AS reason
  FROM f LEFT JOIN last USING (path)
)
SELECT path, reason FROM r WHERE reason IS NOT NULL
