-- Share of idle, medium and loaded samples per device, with colour bands.
WITH p AS (
  SELECT measurement, device_id, field, timezone('UTC', ts) AS ts, arg_max(value, write_seq) AS value,
         arg_max(loader, write_seq) AS loader, max(write_seq) AS write_seq
  FROM metric_points GROUP BY measurement, device_id, field, ts
), a AS (
  SELECT device_id, CAST(count(*) AS BIGINT) AS samples, 100.0 * count_if(value < 10) / count(*) AS pct_idle,
    100.0 * count_if(value >= 70) / count(*) AS pct_under_load
  FROM p WHERE field = 'gpu_load' GROUP BY ALL
)
SELECT device_id, samples, pct_idle, 100.0 - pct_idle - pct_under_load AS pct_medium, pct_under_load,
  CASE WHEN pct_idle >= 70 THEN 'red' WHEN pct_idle >= 20 THEN 'yellow' ELSE 'green' END AS idle_band,
  CASE WHEN pct_under_load >= 30 THEN 'red' WHEN pct_under_load >= 10 THEN 'yellow' ELSE 'green' END AS load_band
FROM a
