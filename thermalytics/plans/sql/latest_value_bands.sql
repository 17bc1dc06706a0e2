-- Latest load, power and temperatures with their colour band.
WITH p AS (
  SELECT measurement, device_id, field, timezone('UTC', ts) AS ts, arg_max(value, write_seq) AS value,
         arg_max(loader, write_seq) AS loader, max(write_seq) AS write_seq
  FROM metric_points GROUP BY measurement, device_id, field, ts
), l AS (SELECT device_id, field, max(ts) AS ts, arg_max(value, ts) AS value FROM p
  WHERE field IN ('gpu_load', 'board_power_draw', 'cpu_temperature', 'gpu_temperature') GROUP BY ALL)
SELECT *, CASE field
  WHEN 'gpu_load' THEN CASE WHEN value >= 90 THEN 'red' WHEN value >= 70 THEN 'yellow' ELSE 'green' END
  WHEN 'board_power_draw' THEN CASE WHEN value >= 350 THEN 'red' WHEN value >= 250 THEN 'yellow' ELSE 'green' END
  WHEN 'cpu_temperature' THEN CASE WHEN value >= 85 THEN 'red' WHEN value >= 70 THEN 'yellow' ELSE 'green' END
  ELSE CASE WHEN value >= 80 THEN 'red' ELSE 'green' END END AS band
FROM l
