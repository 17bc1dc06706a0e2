-- Month-over-month change of GPU temperature percentiles per device.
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
  SELECT device_id, CAST(date_trunc('month', ts) AS DATE) AS month, quantile_cont(gpu_temperature, 0.5) AS p50_gpu_temp,
    quantile_cont(gpu_temperature, 0.95) AS p95_gpu_temp, max(gpu_temperature) AS max_gpu_temp
  FROM s WHERE ts IS NOT NULL GROUP BY ALL)
SELECT *, p50_gpu_temp - lag(p50_gpu_temp) OVER w AS change_p50, p95_gpu_temp - lag(p95_gpu_temp) OVER w AS change_p95,
  max_gpu_temp - lag(max_gpu_temp) OVER w AS change_max
FROM a WINDOW w AS (PARTITION BY device_id ORDER BY month)
