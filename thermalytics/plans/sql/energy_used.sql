-- Energy per device and day: each reading holds until the next one, at most 60 seconds away.
WITH s AS (
  SELECT DISTINCT device_id, seq, try_strptime(ts, '%Y-%m-%dT%H:%M:%S') AS ts, board_power_draw AS watts
  FROM gpu_samples WHERE isfinite(board_power_draw)
), n AS (
  SELECT *, lead(ts) OVER (PARTITION BY device_id ORDER BY ts, seq) AS until FROM s WHERE ts IS NOT NULL
), held AS (
  SELECT device_id, ts, watts, CASE WHEN epoch(until) - epoch(ts) <= 60 THEN until ELSE ts END AS until FROM n
), parts AS (
  SELECT device_id, CAST(ts AS DATE) AS date, watts,
         (epoch(least(until, date_trunc('day', ts) + INTERVAL 1 DAY)) - epoch(ts)) / 3600.0 AS hours FROM held
  UNION ALL
  SELECT device_id, CAST(until AS DATE), watts, (epoch(until) - epoch(date_trunc('day', until))) / 3600.0
  FROM held WHERE CAST(until AS DATE) > CAST(ts AS DATE)
)
SELECT device_id, date, sum(hours) AS measured_hours, sum(hours * watts / 1000) AS kwh, sum(hours * watts / 1000) * 0.12 AS cost
FROM parts GROUP BY device_id, date
