-- GPU temperature above 85 at three consecutive 30-second evaluations, once per run.
WITH s AS (
  SELECT device_id, session_id, seq, try_strptime(ts, '%Y-%m-%dT%H:%M:%S') AS ts,
         CASE WHEN NOT isnan(gpu_temperature) THEN gpu_temperature END AS gpu_temperature,
         CASE WHEN NOT isnan(cpu_temperature) THEN cpu_temperature END AS cpu_temperature,
         CASE WHEN NOT isnan(hot_spot) THEN hot_spot END AS hot_spot,
         CASE WHEN NOT isnan(gpu_load) THEN gpu_load END AS gpu_load,
         CASE WHEN NOT isnan(board_power_draw) THEN board_power_draw END AS board_power_draw,
         CASE WHEN NOT isnan(memory_used) THEN memory_used END AS memory_used,
         CASE WHEN NOT isnan(system_memory_used) THEN system_memory_used END AS system_memory_used,
         CASE WHEN NOT isnan(gpu_clock) THEN gpu_clock END AS gpu_clock,
         CASE WHEN NOT isnan(memory_clock) THEN memory_clock END AS memory_clock
  FROM gpu_samples
), lv AS (
  SELECT device_id, time_bucket(INTERVAL 30 SECOND, ts) AS ws, arg_max(gpu_temperature, (ts, seq)) AS last
  FROM s WHERE ts IS NOT NULL AND gpu_temperature IS NOT NULL GROUP BY ALL
), seqd AS (
  SELECT device_id, ws, last > 85 AS hot,
    lag(ws) OVER (PARTITION BY device_id ORDER BY ws) AS pws,
    lag(last > 85) OVER (PARTITION BY device_id ORDER BY ws) AS phot
  FROM lv
), starts AS (
  SELECT device_id, ws, hot,
    CASE WHEN hot AND NOT (coalesce(phot, false) AND pws = ws - INTERVAL 30 SECOND) THEN 1 ELSE 0 END AS is_start
  FROM seqd
), runs AS (
  SELECT *, sum(is_start) OVER (PARTITION BY device_id ORDER BY ws) AS run_id FROM starts WHERE hot
), grouped AS (
  SELECT device_id, run_id, ws, row_number() OVER (PARTITION BY device_id, run_id ORDER BY ws) AS k,
    min(ws) OVER (PARTITION BY device_id, run_id) AS run_start FROM runs
)
SELECT device_id, run_start, ws + INTERVAL 30 SECOND AS fired_at FROM grouped
WHERE k = 3 AND ws = run_start + INTERVAL 60 SECOND
