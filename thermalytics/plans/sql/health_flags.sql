-- Per device percentiles and warning flags.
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
  SELECT device_id, quantile_cont(gpu_temperature, 0.5) AS p50_gpu_temp, quantile_cont(gpu_temperature, 0.95) AS p95_gpu_temp,
    max(gpu_temperature) AS max_gpu_temp, quantile_cont(board_power_draw, 0.5) AS p50_power, max(board_power_draw) AS max_power,
    quantile_cont(gpu_load, 0.5) AS p50_load, min(gpu_load) AS min_load
  FROM s GROUP BY ALL)
SELECT device_id, p50_gpu_temp, p95_gpu_temp, max_gpu_temp, p95_gpu_temp - p50_gpu_temp AS temp_spread,
  p50_power, max_power, p50_load, min_load,
  coalesce(p95_gpu_temp > 85, false) AS hot_p95, coalesce(max_gpu_temp > 90, false) AS throttling_risk,
  coalesce(max_gpu_temp > 95, false) AS critical_temp, coalesce(p50_gpu_temp > 55, false) AS warm_median,
  coalesce(p50_power > 150, false) AS high_median_power, coalesce(max_power > 400, false) AS power_peak,
  coalesce(p50_load > 30, false) AS busy_median, coalesce(min_load = 100, false) AS always_full_load,
  coalesce(p95_gpu_temp - p50_gpu_temp BETWEEN 20 AND 40, false) AS spread_normal
FROM a
