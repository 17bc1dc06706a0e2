-- Per device summary over all stored samples.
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
)
SELECT device_id,
  avg(gpu_temperature) AS avg_gpu_temp, max(gpu_temperature) AS max_gpu_temp, min(gpu_temperature) AS min_gpu_temp,
  avg(cpu_temperature) AS avg_cpu_temp, max(cpu_temperature) AS max_cpu_temp, min(cpu_temperature) AS min_cpu_temp,
  avg(gpu_load) AS avg_gpu_load, max(gpu_load) AS max_gpu_load,
  avg(board_power_draw) AS avg_power_draw, max(board_power_draw) AS max_power_draw,
  sum(board_power_draw) AS total_power_consumption,
  avg(gpu_clock) AS avg_gpu_clock, avg(memory_clock) AS avg_memory_clock,
  avg(memory_used) AS avg_gpu_memory, max(memory_used) AS max_gpu_memory,
  CAST(count(*) AS BIGINT) AS total_records
FROM s GROUP BY device_id
