-- One-second means of the five minutes ending one second after each device's latest point.
WITH p AS (
  SELECT measurement, device_id, field, timezone('UTC', ts) AS ts, arg_max(value, write_seq) AS value,
         arg_max(loader, write_seq) AS loader, max(write_seq) AS write_seq
  FROM metric_points GROUP BY measurement, device_id, field, ts
), st AS (SELECT device_id, max(ts) + INTERVAL 1 SECOND AS stop FROM p GROUP BY ALL)
SELECT p.device_id, p.field, time_bucket(INTERVAL 1 SECOND, p.ts) + INTERVAL 1 SECOND AS ts, avg(p.value) AS value
FROM p JOIN st ON p.device_id = st.device_id
WHERE p.ts >= st.stop - INTERVAL 5 MINUTE AND p.ts < st.stop
GROUP BY ALL
