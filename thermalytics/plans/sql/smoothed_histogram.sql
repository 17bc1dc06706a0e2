-- Histogram of one-minute means per series and bucket.
WITH p AS (
  SELECT measurement, device_id, field, timezone('UTC', ts) AS ts, arg_max(value, write_seq) AS value,
         arg_max(loader, write_seq) AS loader, max(write_seq) AS write_seq
  FROM metric_points GROUP BY measurement, device_id, field, ts
), widths AS (
  SELECT * FROM (VALUES ('gpu_temperature', 1.0), ('gpu_load', 5.0), ('board_power_draw', 10.0), ('memory_used', 200.0),
    ('gpu_memory_used', 200.0), ('hot_spot', 1.0), ('hot_spot_temperature', 1.0), ('gpu_clock', 50.0)) AS t(field, w)
), m AS (
  SELECT device_id, field, time_bucket(INTERVAL 1 MINUTE, ts) AS wstart, avg(value) AS mean FROM p
  WHERE field IN (SELECT field FROM widths) GROUP BY ALL
)
SELECT device_id, field, CAST(floor(round(mean, 9) / w) * w AS DOUBLE) AS bucket, CAST(count(*) AS BIGINT) AS windows
FROM m JOIN widths USING (field) GROUP BY ALL
