-- Per device and UTC day statistics over the sample history (exact 95th percentile of load).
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
), t AS (SELECT *, CAST(ts AS DATE) AS date FROM s WHERE ts IS NOT NULL),
p95 AS (
  SELECT device_id, date, min(gpu_load) AS p95_gpu_load FROM (
    SELECT device_id, date, gpu_load,
           cume_dist() OVER (PARTITION BY device_id, date ORDER BY gpu_load) AS cd
    FROM t WHERE gpu_load IS NOT NULL) WHERE cd >= 0.95 GROUP BY ALL
)
SELECT device_id, date,
  avg(gpu_temperature) AS avg_gpu_temp, max(gpu_temperature) AS max_gpu_temp,
  min(gpu_temperature) AS min_gpu_temp, stddev_samp(gpu_temperature) AS stddev_gpu_temp,
  avg(cpu_temperature) AS avg_cpu_temp, max(cpu_temperature) AS max_cpu_temp,
  min(cpu_temperature) AS min_cpu_temp,
  avg(gpu_load) AS avg_gpu_load, max(gpu_load) AS max_gpu_load, any_value(p95.p95_gpu_load) AS p95_gpu_load,
  avg(board_power_draw) AS avg_power_draw, max(board_power_draw) AS max_power_draw,
  min(board_power_draw) AS min_power_draw, sum(board_power_draw) AS total_power_consumption,
  avg(memory_used) AS avg_gpu_memory, max(memory_used) AS max_gpu_memory,
  avg(system_memory_used) AS avg_system_memory, max(system_memory_used) AS max_system_memory,
  CAST(count_if(gpu_temperature > 85) AS BIGINT) AS high_temp_alert_count,
  CAST(count_if(cpu_temperature > 80) AS BIGINT) AS high_cpu_temp_alert_count,
  CAST(count_if(board_power_draw > 300) AS BIGINT) AS high_power_alert_count,
  CAST(count_if(gpu_load > 95) AS BIGINT) AS high_load_alert_count,
  CAST(count(*) AS BIGINT) AS record_count
FROM t LEFT JOIN p95 USING (device_id, date)
GROUP BY device_id, date
