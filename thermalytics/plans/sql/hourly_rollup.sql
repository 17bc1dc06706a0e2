-- Hourly means of six core metrics per device (gpu_memory_used counted as memory_used).
WITH p AS (
  SELECT measurement, device_id, field, timezone('UTC', ts) AS ts, arg_max(value, write_seq) AS value,
         arg_max(loader, write_seq) AS loader, max(write_seq) AS write_seq
  FROM metric_points GROUP BY measurement, device_id, field, ts
), f AS (
  SELECT device_id, CASE WHEN field = 'gpu_memory_used' THEN 'memory_used' ELSE field END AS field, ts, value FROM p
  WHERE field IN ('gpu_temperature', 'cpu_temperature', 'gpu_load', 'board_power_draw', 'gpu_clock', 'memory_used', 'gpu_memory_used')
)
SELECT device_id, strftime(date_trunc('hour', ts), '%Y-%m-%d') AS date, field, date_trunc('hour', ts) AS ts, avg(value) AS value
FROM f GROUP BY device_id, field, date_trunc('hour', ts)
