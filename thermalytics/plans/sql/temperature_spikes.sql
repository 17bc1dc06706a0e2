-- Rises of more than 5 degrees since the device's previous sample.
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
), o AS (
  SELECT device_id, seq, ts, gpu_temperature, cpu_temperature, gpu_load, board_power_draw,
    lag(ts) OVER w AS pts, lag(gpu_temperature) OVER w AS pg, lag(cpu_temperature) OVER w AS pc
  FROM s WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY device_id ORDER BY ts, seq)
), p AS (
  SELECT *, CASE WHEN true THEN pg END AS prev_gpu_temp, CASE WHEN true THEN pc END AS prev_cpu_temp FROM o
)
SELECT device_id, seq, ts, gpu_temperature, prev_gpu_temp, gpu_temperature - prev_gpu_temp AS gpu_temp_change,
  cpu_temperature, prev_cpu_temp, cpu_temperature - prev_cpu_temp AS cpu_temp_change, gpu_load, board_power_draw
FROM p WHERE coalesce(gpu_temperature - prev_gpu_temp > 5, false) OR coalesce(cpu_temperature - prev_cpu_temp > 5, false)
