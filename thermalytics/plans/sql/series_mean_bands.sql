-- Mean temperature, power and load per device over the whole range, with band.
WITH p AS (
  SELECT measurement, device_id, field, timezone('UTC', ts) AS ts, arg_max(value, write_seq) AS value,
         arg_max(loader, write_seq) AS loader, max(write_seq) AS write_seq
  FROM metric_points GROUP BY measurement, device_id, field, ts
), m AS (SELECT device_id, field, CAST(count(*) AS BIGINT) AS points, avg(value) AS mean FROM p
  WHERE field IN ('gpu_temperature', 'board_power_draw', 'gpu_load') GROUP BY ALL)
SELECT *, CASE field
  WHEN 'gpu_temperature' THEN CASE WHEN mean >= 80 THEN 'red' WHEN mean >= 60 THEN 'yellow' ELSE 'green' END
  WHEN 'board_power_draw' THEN CASE WHEN mean >= 300 THEN 'red' WHEN mean >= 200 THEN 'yellow' ELSE 'green' END
  ELSE CASE WHEN mean >= 80 THEN 'red' WHEN mean >= 50 THEN 'yellow' ELSE 'green' END END AS band
FROM m
