-- Cumulative and per-bin counts of temperature (30..90 by 5) and load (0..100 by 10).
WITH p AS (
  SELECT measurement, device_id, field, timezone('UTC', ts) AS ts, arg_max(value, write_seq) AS value,
         arg_max(loader, write_seq) AS loader, max(write_seq) AS write_seq
  FROM metric_points GROUP BY measurement, device_id, field, ts
), b AS (
  SELECT * FROM (VALUES ('gpu_temperature', 30.0, 0), ('gpu_temperature', 35.0, 1), ('gpu_temperature', 40.0, 2), ('gpu_temperature', 45.0, 3), ('gpu_temperature', 50.0, 4), ('gpu_temperature', 55.0, 5), ('gpu_temperature', 60.0, 6), ('gpu_temperature', 65.0, 7), ('gpu_temperature', 70.0, 8), ('gpu_temperature', 75.0, 9), ('gpu_temperature', 80.0, 10), ('gpu_temperature', 85.0, 11), ('gpu_temperature', 90.0, 12), ('gpu_load', 0.0, 0), ('gpu_load', 10.0, 1), ('gpu_load', 20.0, 2), ('gpu_load', 30.0, 3), ('gpu_load', 40.0, 4), ('gpu_load', 50.0, 5), ('gpu_load', 60.0, 6), ('gpu_load', 70.0, 7), ('gpu_load', 80.0, 8), ('gpu_load', 90.0, 9), ('gpu_load', 100.0, 10)) AS t(field, le, i)
), s AS (SELECT DISTINCT device_id, field FROM p WHERE field IN ('gpu_temperature', 'gpu_load'))
SELECT s.device_id, s.field, b.le,
  CAST((SELECT count(*) FROM p WHERE p.device_id = s.device_id AND p.field = s.field AND p.value <= b.le) AS BIGINT) AS cumulative_count,
  CAST((SELECT count(*) FROM p WHERE p.device_id = s.device_id AND p.field = s.field AND p.value <= b.le
        AND (b.i = 0 OR p.value > (SELECT b2.le FROM b b2 WHERE b2.field = b.field AND b2.i = b.i - 1))) AS BIGINT) AS bin_count
FROM s JOIN b ON s.field = b.field
