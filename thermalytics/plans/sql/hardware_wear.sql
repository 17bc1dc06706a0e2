-- Daily means under load and their least-squares trend over 30 days.
WITH p AS (
  SELECT device_id, field, timezone('UTC', ts) AS ts, arg_max(value, write_seq) AS value
  FROM metric_points WHERE measurement = 'gpu_metrics' GROUP BY ALL
), busy AS (SELECT device_id, ts FROM p WHERE field = 'gpu_load' AND isfinite(value) AND value >= 70),
days AS (
  SELECT device_id, field, CAST(ts AS DATE) AS day, avg(value) AS value
  FROM p SEMI JOIN busy USING (device_id, ts)
  WHERE isfinite(value) AND field IN ('gpu_temperature', 'board_power_draw', 'fan_1_speed_rpm', 'fan_2_speed_rpm')
  GROUP BY ALL
)
SELECT device_id, field, count(*) AS days, avg(value) AS mean_value,
       CASE WHEN count(*) > 1 THEN regr_slope(value, day - DATE '2024-01-01') * 30 END AS change_per_30_days
FROM days GROUP BY ALL
