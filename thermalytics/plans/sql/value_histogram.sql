-- Raw temperature (width 2) and load (width 5) histograms per series.
WITH p AS (
  SELECT measurement, device_id, field, timezone('UTC', ts) AS ts, arg_max(value, write_seq) AS value,
         arg_max(loader, write_seq) AS loader, max(write_seq) AS write_seq
  FROM metric_points GROUP BY measurement, device_id, field, ts
)
SELECT device_id, field, CAST(floor(value / w) * w AS DOUBLE) AS bucket, CAST(count(*) AS BIGINT) AS count
FROM (SELECT *, CASE field WHEN 'gpu_temperature' THEN 2.0 ELSE 5.0 END AS w FROM p WHERE field IN ('gpu_temperature', 'gpu_load'))
GROUP BY ALL
