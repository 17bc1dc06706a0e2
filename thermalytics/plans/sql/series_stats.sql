-- Min, Avg and Max rows per series; extremes with the earliest time holding them.
WITH p AS (
  SELECT measurement, device_id, field, timezone('UTC', ts) AS ts, arg_max(value, write_seq) AS value,
         arg_max(loader, write_seq) AS loader, max(write_seq) AS write_seq
  FROM metric_points GROUP BY measurement, device_id, field, ts
), a AS (SELECT device_id, field, min(value) AS mn, max(value) AS mx, avg(value) AS av FROM p GROUP BY ALL)
SELECT a.device_id, a.field, 'Min' AS stat, (SELECT min(ts) FROM p WHERE p.device_id = a.device_id AND p.field = a.field AND p.value = a.mn) AS ts, mn AS value FROM a
UNION ALL
SELECT device_id, field, 'Avg', NULL, av FROM a
UNION ALL
SELECT a.device_id, a.field, 'Max', (SELECT min(ts) FROM p WHERE p.device_id = a.device_id AND p.field = a.field AND p.value = a.mx), mx FROM a
