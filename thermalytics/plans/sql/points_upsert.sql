-- Point store content: the write with the highest write_seq per point key.
WITH p AS (
  SELECT measurement, device_id, field, timezone('UTC', ts) AS ts, arg_max(value, write_seq) AS value,
         arg_max(loader, write_seq) AS loader, max(write_seq) AS write_seq
  FROM metric_points GROUP BY measurement, device_id, field, ts
)
SELECT measurement, device_id, field, ts, value, loader, write_seq FROM p
