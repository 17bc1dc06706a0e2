-- One-minute means of every series, stamped at the window end.
WITH p AS (
  SELECT measurement, device_id, field, timezone('UTC', ts) AS ts, arg_max(value, write_seq) AS value,
         arg_max(loader, write_seq) AS loader, max(write_seq) AS write_seq
  FROM metric_points GROUP BY measurement, device_id, field, ts
)
SELECT device_id, field, time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 1 MINUTE AS ts, avg(value) AS value FROM p GROUP BY ALL
