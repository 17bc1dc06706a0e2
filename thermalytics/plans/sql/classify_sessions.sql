-- Idle, gaming or unknown per session from its mean non-zero load.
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
), a AS (SELECT device_id, session_id, avg(CASE WHEN gpu_load <> 0 THEN gpu_load END) AS avg_nonzero_load FROM s GROUP BY ALL)
SELECT *, CASE WHEN avg_nonzero_load IS NULL THEN 'unknown' WHEN avg_nonzero_load > 30 THEN 'gaming' ELSE 'idle' END AS scenario FROM a
