-- Last, mean, min, max and count of each series' 10-minute means.
WITH p AS (
  SELECT measurement, device_id, field, timezone('UTC', ts) AS ts, arg_max(value, write_seq) AS value,
         arg_max(loader, write_seq) AS loader, max(write_seq) AS write_seq
  FROM metric_points GROUP BY measurement, device_id, field, ts
), m AS (SELECT device_id, field, time_bucket(INTERVAL 10 MINUTE, ts) AS w, avg(value) AS v FROM p GROUP BY ALL)
SELECT device_id, field, arg_max(v, w) AS last, avg(v) AS mean, min(v) AS min, max(v) AS max, CAST(count(*) AS BIGINT) AS windows
FROM m GROUP BY ALL
