-- Exact percentile table per series (linear interpolation at rank q(n-1)).
WITH p AS (
  SELECT measurement, device_id, field, timezone('UTC', ts) AS ts, arg_max(value, write_seq) AS value,
         arg_max(loader, write_seq) AS loader, max(write_seq) AS write_seq
  FROM metric_points GROUP BY measurement, device_id, field, ts
), a AS (
  SELECT device_id, field, min(value) AS mn, quantile_cont(value, 0.5) AS p50, avg(value) AS mean,
    quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99, max(value) AS mx
  FROM p WHERE field IN ('gpu_temperature', 'hot_spot', 'hot_spot_temperature', 'board_power_draw', 'gpu_load') GROUP BY ALL
)
SELECT device_id, field, stat, value FROM (
  SELECT device_id, field, 'Min' AS stat, mn AS value FROM a
  UNION ALL SELECT device_id, field, 'P50 (Median)', p50 FROM a
  UNION ALL SELECT device_id, field, 'Mean', mean FROM a
  UNION ALL SELECT device_id, field, 'P95', p95 FROM a
  UNION ALL SELECT device_id, field, 'P99', p99 FROM a WHERE field NOT IN ('board_power_draw', 'gpu_load')
  UNION ALL SELECT device_id, field, 'Max', mx FROM a
)
