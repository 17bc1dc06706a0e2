-- Writes of each day, and how many are left when closed days keep the latest of every point.
WITH w AS (SELECT *, CAST(timezone('UTC', ts) AS DATE) AS date FROM metric_points),
d AS (
  SELECT date, count(*) AS writes, count(DISTINCT (measurement, device_id, field, ts)) AS points
  FROM w GROUP BY date
)
SELECT date, date < max(date) OVER () AS closed, writes AS writes_before,
       CASE WHEN date < max(date) OVER () THEN points ELSE writes END AS writes_after
FROM d
