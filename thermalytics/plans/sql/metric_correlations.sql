-- Per device Pearson r of six metrics, a missing reading counted as 0.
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
)
SELECT device_id, 'gpu_temperature' AS metric1, 'cpu_temperature' AS metric2, CASE WHEN regr_count(coalesce(cpu_temperature, 0), coalesce(gpu_temperature, 0)) < 2 OR regr_sxx(coalesce(cpu_temperature, 0), coalesce(gpu_temperature, 0)) = 0 OR regr_syy(coalesce(cpu_temperature, 0), coalesce(gpu_temperature, 0)) = 0 THEN NULL ELSE round(regr_sxy(coalesce(cpu_temperature, 0), coalesce(gpu_temperature, 0)) / sqrt(regr_sxx(coalesce(cpu_temperature, 0), coalesce(gpu_temperature, 0)) * regr_syy(coalesce(cpu_temperature, 0), coalesce(gpu_temperature, 0))), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'gpu_temperature' AS metric1, 'gpu_load' AS metric2, CASE WHEN regr_count(coalesce(gpu_load, 0), coalesce(gpu_temperature, 0)) < 2 OR regr_sxx(coalesce(gpu_load, 0), coalesce(gpu_temperature, 0)) = 0 OR regr_syy(coalesce(gpu_load, 0), coalesce(gpu_temperature, 0)) = 0 THEN NULL ELSE round(regr_sxy(coalesce(gpu_load, 0), coalesce(gpu_temperature, 0)) / sqrt(regr_sxx(coalesce(gpu_load, 0), coalesce(gpu_temperature, 0)) * regr_syy(coalesce(gpu_load, 0), coalesce(gpu_temperature, 0))), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'gpu_temperature' AS metric1, 'board_power_draw' AS metric2, CASE WHEN regr_count(coalesce(board_power_draw, 0), coalesce(gpu_temperature, 0)) < 2 OR regr_sxx(coalesce(board_power_draw, 0), coalesce(gpu_temperature, 0)) = 0 OR regr_syy(coalesce(board_power_draw, 0), coalesce(gpu_temperature, 0)) = 0 THEN NULL ELSE round(regr_sxy(coalesce(board_power_draw, 0), coalesce(gpu_temperature, 0)) / sqrt(regr_sxx(coalesce(board_power_draw, 0), coalesce(gpu_temperature, 0)) * regr_syy(coalesce(board_power_draw, 0), coalesce(gpu_temperature, 0))), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'gpu_temperature' AS metric1, 'memory_used' AS metric2, CASE WHEN regr_count(coalesce(memory_used, 0), coalesce(gpu_temperature, 0)) < 2 OR regr_sxx(coalesce(memory_used, 0), coalesce(gpu_temperature, 0)) = 0 OR regr_syy(coalesce(memory_used, 0), coalesce(gpu_temperature, 0)) = 0 THEN NULL ELSE round(regr_sxy(coalesce(memory_used, 0), coalesce(gpu_temperature, 0)) / sqrt(regr_sxx(coalesce(memory_used, 0), coalesce(gpu_temperature, 0)) * regr_syy(coalesce(memory_used, 0), coalesce(gpu_temperature, 0))), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'gpu_temperature' AS metric1, 'gpu_clock' AS metric2, CASE WHEN regr_count(coalesce(gpu_clock, 0), coalesce(gpu_temperature, 0)) < 2 OR regr_sxx(coalesce(gpu_clock, 0), coalesce(gpu_temperature, 0)) = 0 OR regr_syy(coalesce(gpu_clock, 0), coalesce(gpu_temperature, 0)) = 0 THEN NULL ELSE round(regr_sxy(coalesce(gpu_clock, 0), coalesce(gpu_temperature, 0)) / sqrt(regr_sxx(coalesce(gpu_clock, 0), coalesce(gpu_temperature, 0)) * regr_syy(coalesce(gpu_clock, 0), coalesce(gpu_temperature, 0))), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'cpu_temperature' AS metric1, 'gpu_temperature' AS metric2, CASE WHEN regr_count(coalesce(gpu_temperature, 0), coalesce(cpu_temperature, 0)) < 2 OR regr_sxx(coalesce(gpu_temperature, 0), coalesce(cpu_temperature, 0)) = 0 OR regr_syy(coalesce(gpu_temperature, 0), coalesce(cpu_temperature, 0)) = 0 THEN NULL ELSE round(regr_sxy(coalesce(gpu_temperature, 0), coalesce(cpu_temperature, 0)) / sqrt(regr_sxx(coalesce(gpu_temperature, 0), coalesce(cpu_temperature, 0)) * regr_syy(coalesce(gpu_temperature, 0), coalesce(cpu_temperature, 0))), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'cpu_temperature' AS metric1, 'gpu_load' AS metric2, CASE WHEN regr_count(coalesce(gpu_load, 0), coalesce(cpu_temperature, 0)) < 2 OR regr_sxx(coalesce(gpu_load, 0), coalesce(cpu_temperature, 0)) = 0 OR regr_syy(coalesce(gpu_load, 0), coalesce(cpu_temperature, 0)) = 0 THEN NULL ELSE round(regr_sxy(coalesce(gpu_load, 0), coalesce(cpu_temperature, 0)) / sqrt(regr_sxx(coalesce(gpu_load, 0), coalesce(cpu_temperature, 0)) * regr_syy(coalesce(gpu_load, 0), coalesce(cpu_temperature, 0))), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'cpu_temperature' AS metric1, 'board_power_draw' AS metric2, CASE WHEN regr_count(coalesce(board_power_draw, 0), coalesce(cpu_temperature, 0)) < 2 OR regr_sxx(coalesce(board_power_draw, 0), coalesce(cpu_temperature, 0)) = 0 OR regr_syy(coalesce(board_power_draw, 0), coalesce(cpu_temperature, 0)) = 0 THEN NULL ELSE round(regr_sxy(coalesce(board_power_draw, 0), coalesce(cpu_temperature, 0)) / sqrt(regr_sxx(coalesce(board_power_draw, 0), coalesce(cpu_temperature, 0)) * regr_syy(coalesce(board_power_draw, 0), coalesce(cpu_temperature, 0))), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'cpu_temperature' AS metric1, 'memory_used' AS metric2, CASE WHEN regr_count(coalesce(memory_used, 0), coalesce(cpu_temperature, 0)) < 2 OR regr_sxx(coalesce(memory_used, 0), coalesce(cpu_temperature, 0)) = 0 OR regr_syy(coalesce(memory_used, 0), coalesce(cpu_temperature, 0)) = 0 THEN NULL ELSE round(regr_sxy(coalesce(memory_used, 0), coalesce(cpu_temperature, 0)) / sqrt(regr_sxx(coalesce(memory_used, 0), coalesce(cpu_temperature, 0)) * regr_syy(coalesce(memory_used, 0), coalesce(cpu_temperature, 0))), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'cpu_temperature' AS metric1, 'gpu_clock' AS metric2, CASE WHEN regr_count(coalesce(gpu_clock, 0), coalesce(cpu_temperature, 0)) < 2 OR regr_sxx(coalesce(gpu_clock, 0), coalesce(cpu_temperature, 0)) = 0 OR regr_syy(coalesce(gpu_clock, 0), coalesce(cpu_temperature, 0)) = 0 THEN NULL ELSE round(regr_sxy(coalesce(gpu_clock, 0), coalesce(cpu_temperature, 0)) / sqrt(regr_sxx(coalesce(gpu_clock, 0), coalesce(cpu_temperature, 0)) * regr_syy(coalesce(gpu_clock, 0), coalesce(cpu_temperature, 0))), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'gpu_load' AS metric1, 'gpu_temperature' AS metric2, CASE WHEN regr_count(coalesce(gpu_temperature, 0), coalesce(gpu_load, 0)) < 2 OR regr_sxx(coalesce(gpu_temperature, 0), coalesce(gpu_load, 0)) = 0 OR regr_syy(coalesce(gpu_temperature, 0), coalesce(gpu_load, 0)) = 0 THEN NULL ELSE round(regr_sxy(coalesce(gpu_temperature, 0), coalesce(gpu_load, 0)) / sqrt(regr_sxx(coalesce(gpu_temperature, 0), coalesce(gpu_load, 0)) * regr_syy(coalesce(gpu_temperature, 0), coalesce(gpu_load, 0))), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'gpu_load' AS metric1, 'cpu_temperature' AS metric2, CASE WHEN regr_count(coalesce(cpu_temperature, 0), coalesce(gpu_load, 0)) < 2 OR regr_sxx(coalesce(cpu_temperature, 0), coalesce(gpu_load, 0)) = 0 OR regr_syy(coalesce(cpu_temperature, 0), coalesce(gpu_load, 0)) = 0 THEN NULL ELSE round(regr_sxy(coalesce(cpu_temperature, 0), coalesce(gpu_load, 0)) / sqrt(regr_sxx(coalesce(cpu_temperature, 0), coalesce(gpu_load, 0)) * regr_syy(coalesce(cpu_temperature, 0), coalesce(gpu_load, 0))), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'gpu_load' AS metric1, 'board_power_draw' AS metric2, CASE WHEN regr_count(coalesce(board_power_draw, 0), coalesce(gpu_load, 0)) < 2 OR regr_sxx(coalesce(board_power_draw, 0), coalesce(gpu_load, 0)) = 0 OR regr_syy(coalesce(board_power_draw, 0), coalesce(gpu_load, 0)) = 0 THEN NULL ELSE round(regr_sxy(coalesce(board_power_draw, 0), coalesce(gpu_load, 0)) / sqrt(regr_sxx(coalesce(board_power_draw, 0), coalesce(gpu_load, 0)) * regr_syy(coalesce(board_power_draw, 0), coalesce(gpu_load, 0))), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'gpu_load' AS metric1, 'memory_used' AS metric2, CASE WHEN regr_count(coalesce(memory_used, 0), coalesce(gpu_load, 0)) < 2 OR regr_sxx(coalesce(memory_used, 0), coalesce(gpu_load, 0)) = 0 OR regr_syy(coalesce(memory_used, 0), coalesce(gpu_load, 0)) = 0 THEN NULL ELSE round(regr_sxy(coalesce(memory_used, 0), coalesce(gpu_load, 0)) / sqrt(regr_sxx(coalesce(memory_used, 0), coalesce(gpu_load, 0)) * regr_syy(coalesce(memory_used, 0), coalesce(gpu_load, 0))), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'gpu_load' AS metric1, 'gpu_clock' AS metric2, CASE WHEN regr_count(coalesce(gpu_clock, 0), coalesce(gpu_load, 0)) < 2 OR regr_sxx(coalesce(gpu_clock, 0), coalesce(gpu_load, 0)) = 0 OR regr_syy(coalesce(gpu_clock, 0), coalesce(gpu_load, 0)) = 0 THEN NULL ELSE round(regr_sxy(coalesce(gpu_clock, 0), coalesce(gpu_load, 0)) / sqrt(regr_sxx(coalesce(gpu_clock, 0), coalesce(gpu_load, 0)) * regr_syy(coalesce(gpu_clock, 0), coalesce(gpu_load, 0))), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'board_power_draw' AS metric1, 'gpu_temperature' AS metric2, CASE WHEN regr_count(coalesce(gpu_temperature, 0), coalesce(board_power_draw, 0)) < 2 OR regr_sxx(coalesce(gpu_temperature, 0), coalesce(board_power_draw, 0)) = 0 OR regr_syy(coalesce(gpu_temperature, 0), coalesce(board_power_draw, 0)) = 0 THEN NULL ELSE round(regr_sxy(coalesce(gpu_temperature, 0), coalesce(board_power_draw, 0)) / sqrt(regr_sxx(coalesce(gpu_temperature, 0), coalesce(board_power_draw, 0)) * regr_syy(coalesce(gpu_temperature, 0), coalesce(board_power_draw, 0))), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'board_power_draw' AS metric1, 'cpu_temperature' AS metric2, CASE WHEN regr_count(coalesce(cpu_temperature, 0), coalesce(board_power_draw, 0)) < 2 OR regr_sxx(coalesce(cpu_temperature, 0), coalesce(board_power_draw, 0)) = 0 OR regr_syy(coalesce(cpu_temperature, 0), coalesce(board_power_draw, 0)) = 0 THEN NULL ELSE round(regr_sxy(coalesce(cpu_temperature, 0), coalesce(board_power_draw, 0)) / sqrt(regr_sxx(coalesce(cpu_temperature, 0), coalesce(board_power_draw, 0)) * regr_syy(coalesce(cpu_temperature, 0), coalesce(board_power_draw, 0))), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'board_power_draw' AS metric1, 'gpu_load' AS metric2, CASE WHEN regr_count(coalesce(gpu_load, 0), coalesce(board_power_draw, 0)) < 2 OR regr_sxx(coalesce(gpu_load, 0), coalesce(board_power_draw, 0)) = 0 OR regr_syy(coalesce(gpu_load, 0), coalesce(board_power_draw, 0)) = 0 THEN NULL ELSE round(regr_sxy(coalesce(gpu_load, 0), coalesce(board_power_draw, 0)) / sqrt(regr_sxx(coalesce(gpu_load, 0), coalesce(board_power_draw, 0)) * regr_syy(coalesce(gpu_load, 0), coalesce(board_power_draw, 0))), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'board_power_draw' AS metric1, 'memory_used' AS metric2, CASE WHEN regr_count(coalesce(memory_used, 0), coalesce(board_power_draw, 0)) < 2 OR regr_sxx(coalesce(memory_used, 0), coalesce(board_power_draw, 0)) = 0 OR regr_syy(coalesce(memory_used, 0), coalesce(board_power_draw, 0)) = 0 THEN NULL ELSE round(regr_sxy(coalesce(memory_used, 0), coalesce(board_power_draw, 0)) / sqrt(regr_sxx(coalesce(memory_used, 0), coalesce(board_power_draw, 0)) * regr_syy(coalesce(memory_used, 0), coalesce(board_power_draw, 0))), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'board_power_draw' AS metric1, 'gpu_clock' AS metric2, CASE WHEN regr_count(coalesce(gpu_clock, 0), coalesce(board_power_draw, 0)) < 2 OR regr_sxx(coalesce(gpu_clock, 0), coalesce(board_power_draw, 0)) = 0 OR regr_syy(coalesce(gpu_clock, 0), coalesce(board_power_draw, 0)) = 0 THEN NULL ELSE round(regr_sxy(coalesce(gpu_clock, 0), coalesce(board_power_draw, 0)) / sqrt(regr_sxx(coalesce(gpu_clock, 0), coalesce(board_power_draw, 0)) * regr_syy(coalesce(gpu_clock, 0), coalesce(board_power_draw, 0))), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'memory_used' AS metric1, 'gpu_temperature' AS metric2, CASE WHEN regr_count(coalesce(gpu_temperature, 0), coalesce(memory_used, 0)) < 2 OR regr_sxx(coalesce(gpu_temperature, 0), coalesce(memory_used, 0)) = 0 OR regr_syy(coalesce(gpu_temperature, 0), coalesce(memory_used, 0)) = 0 THEN NULL ELSE round(regr_sxy(coalesce(gpu_temperature, 0), coalesce(memory_used, 0)) / sqrt(regr_sxx(coalesce(gpu_temperature, 0), coalesce(memory_used, 0)) * regr_syy(coalesce(gpu_temperature, 0), coalesce(memory_used, 0))), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'memory_used' AS metric1, 'cpu_temperature' AS metric2, CASE WHEN regr_count(coalesce(cpu_temperature, 0), coalesce(memory_used, 0)) < 2 OR regr_sxx(coalesce(cpu_temperature, 0), coalesce(memory_used, 0)) = 0 OR regr_syy(coalesce(cpu_temperature, 0), coalesce(memory_used, 0)) = 0 THEN NULL ELSE round(regr_sxy(coalesce(cpu_temperature, 0), coalesce(memory_used, 0)) / sqrt(regr_sxx(coalesce(cpu_temperature, 0), coalesce(memory_used, 0)) * regr_syy(coalesce(cpu_temperature, 0), coalesce(memory_used, 0))), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'memory_used' AS metric1, 'gpu_load' AS metric2, CASE WHEN regr_count(coalesce(gpu_load, 0), coalesce(memory_used, 0)) < 2 OR regr_sxx(coalesce(gpu_load, 0), coalesce(memory_used, 0)) = 0 OR regr_syy(coalesce(gpu_load, 0), coalesce(memory_used, 0)) = 0 THEN NULL ELSE round(regr_sxy(coalesce(gpu_load, 0), coalesce(memory_used, 0)) / sqrt(regr_sxx(coalesce(gpu_load, 0), coalesce(memory_used, 0)) * regr_syy(coalesce(gpu_load, 0), coalesce(memory_used, 0))), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'memory_used' AS metric1, 'board_power_draw' AS metric2, CASE WHEN regr_count(coalesce(board_power_draw, 0), coalesce(memory_used, 0)) < 2 OR regr_sxx(coalesce(board_power_draw, 0), coalesce(memory_used, 0)) = 0 OR regr_syy(coalesce(board_power_draw, 0), coalesce(memory_used, 0)) = 0 THEN NULL ELSE round(regr_sxy(coalesce(board_power_draw, 0), coalesce(memory_used, 0)) / sqrt(regr_sxx(coalesce(board_power_draw, 0), coalesce(memory_used, 0)) * regr_syy(coalesce(board_power_draw, 0), coalesce(memory_used, 0))), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'memory_used' AS metric1, 'gpu_clock' AS metric2, CASE WHEN regr_count(coalesce(gpu_clock, 0), coalesce(memory_used, 0)) < 2 OR regr_sxx(coalesce(gpu_clock, 0), coalesce(memory_used, 0)) = 0 OR regr_syy(coalesce(gpu_clock, 0), coalesce(memory_used, 0)) = 0 THEN NULL ELSE round(regr_sxy(coalesce(gpu_clock, 0), coalesce(memory_used, 0)) / sqrt(regr_sxx(coalesce(gpu_clock, 0), coalesce(memory_used, 0)) * regr_syy(coalesce(gpu_clock, 0), coalesce(memory_used, 0))), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'gpu_clock' AS metric1, 'gpu_temperature' AS metric2, CASE WHEN regr_count(coalesce(gpu_temperature, 0), coalesce(gpu_clock, 0)) < 2 OR regr_sxx(coalesce(gpu_temperature, 0), coalesce(gpu_clock, 0)) = 0 OR regr_syy(coalesce(gpu_temperature, 0), coalesce(gpu_clock, 0)) = 0 THEN NULL ELSE round(regr_sxy(coalesce(gpu_temperature, 0), coalesce(gpu_clock, 0)) / sqrt(regr_sxx(coalesce(gpu_temperature, 0), coalesce(gpu_clock, 0)) * regr_syy(coalesce(gpu_temperature, 0), coalesce(gpu_clock, 0))), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'gpu_clock' AS metric1, 'cpu_temperature' AS metric2, CASE WHEN regr_count(coalesce(cpu_temperature, 0), coalesce(gpu_clock, 0)) < 2 OR regr_sxx(coalesce(cpu_temperature, 0), coalesce(gpu_clock, 0)) = 0 OR regr_syy(coalesce(cpu_temperature, 0), coalesce(gpu_clock, 0)) = 0 THEN NULL ELSE round(regr_sxy(coalesce(cpu_temperature, 0), coalesce(gpu_clock, 0)) / sqrt(regr_sxx(coalesce(cpu_temperature, 0), coalesce(gpu_clock, 0)) * regr_syy(coalesce(cpu_temperature, 0), coalesce(gpu_clock, 0))), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'gpu_clock' AS metric1, 'gpu_load' AS metric2, CASE WHEN regr_count(coalesce(gpu_load, 0), coalesce(gpu_clock, 0)) < 2 OR regr_sxx(coalesce(gpu_load, 0), coalesce(gpu_clock, 0)) = 0 OR regr_syy(coalesce(gpu_load, 0), coalesce(gpu_clock, 0)) = 0 THEN NULL ELSE round(regr_sxy(coalesce(gpu_load, 0), coalesce(gpu_clock, 0)) / sqrt(regr_sxx(coalesce(gpu_load, 0), coalesce(gpu_clock, 0)) * regr_syy(coalesce(gpu_load, 0), coalesce(gpu_clock, 0))), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'gpu_clock' AS metric1, 'board_power_draw' AS metric2, CASE WHEN regr_count(coalesce(board_power_draw, 0), coalesce(gpu_clock, 0)) < 2 OR regr_sxx(coalesce(board_power_draw, 0), coalesce(gpu_clock, 0)) = 0 OR regr_syy(coalesce(board_power_draw, 0), coalesce(gpu_clock, 0)) = 0 THEN NULL ELSE round(regr_sxy(coalesce(board_power_draw, 0), coalesce(gpu_clock, 0)) / sqrt(regr_sxx(coalesce(board_power_draw, 0), coalesce(gpu_clock, 0)) * regr_syy(coalesce(board_power_draw, 0), coalesce(gpu_clock, 0))), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'gpu_clock' AS metric1, 'memory_used' AS metric2, CASE WHEN regr_count(coalesce(memory_used, 0), coalesce(gpu_clock, 0)) < 2 OR regr_sxx(coalesce(memory_used, 0), coalesce(gpu_clock, 0)) = 0 OR regr_syy(coalesce(memory_used, 0), coalesce(gpu_clock, 0)) = 0 THEN NULL ELSE round(regr_sxy(coalesce(memory_used, 0), coalesce(gpu_clock, 0)) / sqrt(regr_sxx(coalesce(memory_used, 0), coalesce(gpu_clock, 0)) * regr_syy(coalesce(memory_used, 0), coalesce(gpu_clock, 0))), 4) END AS correlation FROM s GROUP BY device_id
