-- Every timed sample with the session and scenario that its device and time fall into.
WITH s AS (
  SELECT device_id, session_id, seq, try_strptime(ts, '%Y-%m-%dT%H:%M:%S') AS ts,
         CASE WHEN NOT isnan(gpu_load) THEN gpu_load END AS gpu_load
  FROM gpu_samples
), spans AS (
  SELECT device_id, session_id, min(ts) AS started_at, max(ts) AS ended_at,
         avg(CASE WHEN gpu_load <> 0 THEN gpu_load END) AS nz
  FROM s GROUP BY device_id, session_id
), samples AS (SELECT DISTINCT device_id, seq, ts FROM s WHERE ts IS NOT NULL
), ranked AS (
  SELECT samples.*, spans.session_id,
         CASE WHEN spans.session_id IS NULL THEN NULL WHEN nz IS NULL THEN 'unknown' WHEN nz > 30 THEN 'gaming' ELSE 'idle' END AS scenario,
         row_number() OVER (PARTITION BY samples.device_id, samples.seq ORDER BY started_at DESC, spans.session_id DESC) AS k
  FROM samples LEFT JOIN spans ON spans.device_id = samples.device_id AND samples.ts BETWEEN started_at AND ended_at
)
SELECT device_id, seq, ts, session_id, scenario FROM ranked WHERE k = 1
