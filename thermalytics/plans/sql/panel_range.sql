-- Ten-minute means of two temperatures over the 30 days before 1 March 2024.
WITH w AS (
  SELECT device_id, CASE field WHEN 'hot_spot_temperature' THEN 'hot_spot' ELSE field END AS field,
         timezone('UTC', ts) AS ts, value, write_seq
  FROM metric_points
  WHERE measurement = 'gpu_metrics' AND field IN ('gpu_temperature', 'hot_spot', 'hot_spot_temperature')
), p AS (
  SELECT device_id, field, ts, arg_max(value, write_seq) AS value FROM w
  WHERE ts >= TIMESTAMP '2024-01-31' AND ts < TIMESTAMP '2024-03-01' GROUP BY ALL
)
SELECT device_id, field, time_bucket(INTERVAL 10 MINUTE, ts) + INTERVAL 10 MINUTE AS ts, avg(value) AS value
FROM p GROUP BY ALL
