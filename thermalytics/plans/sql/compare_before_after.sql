-- GPU temperature percentiles before and after 2024-02-15 per device.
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
  SELECT device_id,
    quantile_cont(gpu_temperature, 0.5) FILTER (WHERE ts < TIMESTAMP '2024-02-15 00:00:00') AS p50_before,
    quantile_cont(gpu_temperature, 0.5) FILTER (WHERE ts >= TIMESTAMP '2024-02-15 00:00:00') AS p50_after,
    quantile_cont(gpu_temperature, 0.95) FILTER (WHERE ts < TIMESTAMP '2024-02-15 00:00:00') AS p95_before,
    quantile_cont(gpu_temperature, 0.95) FILTER (WHERE ts >= TIMESTAMP '2024-02-15 00:00:00') AS p95_after,
    max(gpu_temperature) FILTER (WHERE ts < TIMESTAMP '2024-02-15 00:00:00') AS max_before,
    max(gpu_temperature) FILTER (WHERE ts >= TIMESTAMP '2024-02-15 00:00:00') AS max_after
  FROM s WHERE ts IS NOT NULL GROUP BY ALL)
SELECT *, p50_after - p50_before AS change_p50, p95_after - p95_before AS change_p95, max_after - max_before AS change_max FROM a
