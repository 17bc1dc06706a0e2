-- The 100 earliest points of every series.
WITH p AS (
  SELECT measurement, device_id, field, timezone('UTC', ts) AS ts, arg_max(value, write_seq) AS value,
         arg_max(loader, write_seq) AS loader, max(write_seq) AS write_seq
  FROM metric_points GROUP BY measurement, device_id, field, ts
), r AS (SELECT device_id, field, ts, value, CAST(row_number() OVER (PARTITION BY device_id, field ORDER BY ts) AS INTEGER) AS n FROM p)
SELECT * FROM r WHERE n <= 100
