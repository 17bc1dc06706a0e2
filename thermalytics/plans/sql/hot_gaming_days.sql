-- Days of the last month on which gaming sessions ran above 85 degrees.
WITH s AS (
  SELECT device_id, session_id, seq, try_strptime(ts, '%Y-%m-%dT%H:%M:%S') AS ts,
         CASE WHEN NOT isnan(gpu_temperature) THEN gpu_temperature END AS gpu_temperature,
         CASE WHEN NOT isnan(cpu_temperature) THEN cpu_temperature END AS cpu_temperature,
         CASE WHEN NOT isnan(hot_spot) THEN hot_spot END AS hot_spot,
         CASE WHEN NOT isnan(gpu_load) THEN gpu_load END AS gpu_load,
         CASE WHEN NOT isnan(board_power_draw) THEN board_power_draw END AS board_power_draw,
         CASE WHEN NOT isnan(memory_used) THEN memory_used END AS memory_used,
         CASE WHEN NOT isnan(system_memory_used) THEN system_memory_used END AS system_memory_used,
         CASE WHEN NOT isnan(gpu_clock) THEN gpu_clock END AS gpu_clock,
         CASE WHEN NOT isnan(memory_clock) THEN memory_clock END AS memory_clock
  FROM gpu_samples
), lab AS (
  SELECT device_id, session_id, CASE WHEN nz IS NULL THEN 'unknown' WHEN nz > 30 THEN 'gaming' ELSE 'idle' END AS scenario
  FROM (SELECT device_id, session_id, avg(CASE WHEN gpu_load <> 0 THEN gpu_load END) AS nz FROM s GROUP BY ALL)
), long AS (
  SELECT s.device_id, lab.scenario, s.seq, s.ts, u.field, u.value
  FROM s JOIN lab USING (device_id, session_id),
  LATERAL (VALUES ('gpu_load', s.gpu_load), ('gpu_temperature', s.gpu_temperature),
                  ('board_power_draw', s.board_power_draw), ('gpu_clock', s.gpu_clock)) AS u(field, value)
  WHERE s.ts IS NOT NULL AND u.value IS NOT NULL
), store AS (
  SELECT 'gpu_sessions' AS measurement, device_id, scenario, field, ts, arg_max(value, seq) AS value FROM long GROUP BY ALL
)
SELECT device_id, CAST(ts AS DATE) AS date, count(*) AS hot_points, max(value) AS max_temperature,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM store
WHERE scenario = 'gaming' AND field = 'gpu_temperature' AND value > 85 AND ts >= TIMESTAMP '2024-03-02' AND ts < TIMESTAMP '2024-04-01'
GROUP BY ALL
