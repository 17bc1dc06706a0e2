-- Line protocol text: one line per device and second, fields in byte order.
WITH p AS (
  SELECT measurement, device_id, field, timezone('UTC', ts) AS ts, arg_max(value, write_seq) AS value,
         arg_max(loader, write_seq) AS loader, max(write_seq) AS write_seq
  FROM metric_points GROUP BY measurement, device_id, field, ts
)
SELECT 'gpu_metrics,device_id=' || device_id || ' ' ||
  string_agg(field || '=' || CAST(value AS VARCHAR), ',' ORDER BY field COLLATE "C") || ' ' || CAST(epoch(ts) AS BIGINT) AS line
FROM p GROUP BY device_id, ts
