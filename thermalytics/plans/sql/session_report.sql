-- One summary line per session.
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
), a AS (
  SELECT device_id, session_id, min(ts) AS started_at, max(ts) AS ended_at, CAST(count(*) AS BIGINT) AS samples,
    avg(CASE WHEN gpu_load <> 0 THEN gpu_load END) AS nz, avg(gpu_load) AS avg_load, avg(gpu_temperature) AS avg_gpu_temp,
    avg(board_power_draw) AS avg_power, max(gpu_temperature) AS max_gpu_temp,
    CAST(count_if(coalesce(gpu_temperature > 90, false) OR coalesce(board_power_draw > 350, false)) AS BIGINT) AS critical_samples
  FROM s GROUP BY ALL)
SELECT device_id, session_id, started_at, ended_at, samples,
  CASE WHEN nz IS NULL THEN 'unknown' WHEN nz > 30 THEN 'gaming' ELSE 'idle' END AS scenario,
  CASE WHEN nz IS NULL THEN 'unknown' WHEN nz > 50 THEN 'heavy_gaming' WHEN nz > 20 THEN 'light_gaming' WHEN nz > 5 THEN 'video' ELSE 'idle' END AS tier,
  CASE WHEN coalesce(avg_load BETWEEN 30 AND 50 AND avg_gpu_temp BETWEEN 50 AND 65 AND avg_power BETWEEN 100 AND 150, false) THEN 'esports'
  WHEN coalesce(avg_load BETWEEN 80 AND 100 AND avg_gpu_temp BETWEEN 70 AND 85 AND avg_power BETWEEN 250 AND 350, false) THEN 'aaa'
  WHEN coalesce(avg_load BETWEEN 60 AND 80 AND avg_gpu_temp BETWEEN 70 AND 75 AND avg_power BETWEEN 200 AND 250, false) THEN 'streaming'
  ELSE 'other' END AS profile, max_gpu_temp, critical_samples
FROM a
