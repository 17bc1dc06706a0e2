-- Per device Pearson r of six metrics over rows where both readings exist.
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
SELECT device_id, 'gpu_temperature' AS metric1, 'cpu_temperature' AS metric2, CASE WHEN regr_count(cpu_temperature, gpu_temperature) < 2 OR regr_sxx(cpu_temperature, gpu_temperature) = 0 OR regr_syy(cpu_temperature, gpu_temperature) = 0 THEN NULL ELSE round(regr_sxy(cpu_temperature, gpu_temperature) / sqrt(regr_sxx(cpu_temperature, gpu_temperature) * regr_syy(cpu_temperature, gpu_temperature)), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'gpu_temperature' AS metric1, 'gpu_load' AS metric2, CASE WHEN regr_count(gpu_load, gpu_temperature) < 2 OR regr_sxx(gpu_load, gpu_temperature) = 0 OR regr_syy(gpu_load, gpu_temperature) = 0 THEN NULL ELSE round(regr_sxy(gpu_load, gpu_temperature) / sqrt(regr_sxx(gpu_load, gpu_temperature) * regr_syy(gpu_load, gpu_temperature)), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'gpu_temperature' AS metric1, 'board_power_draw' AS metric2, CASE WHEN regr_count(board_power_draw, gpu_temperature) < 2 OR regr_sxx(board_power_draw, gpu_temperature) = 0 OR regr_syy(board_power_draw, gpu_temperature) = 0 THEN NULL ELSE round(regr_sxy(board_power_draw, gpu_temperature) / sqrt(regr_sxx(board_power_draw, gpu_temperature) * regr_syy(board_power_draw, gpu_temperature)), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'gpu_temperature' AS metric1, 'memory_used' AS metric2, CASE WHEN regr_count(memory_used, gpu_temperature) < 2 OR regr_sxx(memory_used, gpu_temperature) = 0 OR regr_syy(memory_used, gpu_temperature) = 0 THEN NULL ELSE round(regr_sxy(memory_used, gpu_temperature) / sqrt(regr_sxx(memory_used, gpu_temperature) * regr_syy(memory_used, gpu_temperature)), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'gpu_temperature' AS metric1, 'gpu_clock' AS metric2, CASE WHEN regr_count(gpu_clock, gpu_temperature) < 2 OR regr_sxx(gpu_clock, gpu_temperature) = 0 OR regr_syy(gpu_clock, gpu_temperature) = 0 THEN NULL ELSE round(regr_sxy(gpu_clock, gpu_temperature) / sqrt(regr_sxx(gpu_clock, gpu_temperature) * regr_syy(gpu_clock, gpu_temperature)), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'cpu_temperature' AS metric1, 'gpu_temperature' AS metric2, CASE WHEN regr_count(gpu_temperature, cpu_temperature) < 2 OR regr_sxx(gpu_temperature, cpu_temperature) = 0 OR regr_syy(gpu_temperature, cpu_temperature) = 0 THEN NULL ELSE round(regr_sxy(gpu_temperature, cpu_temperature) / sqrt(regr_sxx(gpu_temperature, cpu_temperature) * regr_syy(gpu_temperature, cpu_temperature)), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'cpu_temperature' AS metric1, 'gpu_load' AS metric2, CASE WHEN regr_count(gpu_load, cpu_temperature) < 2 OR regr_sxx(gpu_load, cpu_temperature) = 0 OR regr_syy(gpu_load, cpu_temperature) = 0 THEN NULL ELSE round(regr_sxy(gpu_load, cpu_temperature) / sqrt(regr_sxx(gpu_load, cpu_temperature) * regr_syy(gpu_load, cpu_temperature)), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'cpu_temperature' AS metric1, 'board_power_draw' AS metric2, CASE WHEN regr_count(board_power_draw, cpu_temperature) < 2 OR regr_sxx(board_power_draw, cpu_temperature) = 0 OR regr_syy(board_power_draw, cpu_temperature) = 0 THEN NULL ELSE round(regr_sxy(board_power_draw, cpu_temperature) / sqrt(regr_sxx(board_power_draw, cpu_temperature) * regr_syy(board_power_draw, cpu_temperature)), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'cpu_temperature' AS metric1, 'memory_used' AS metric2, CASE WHEN regr_count(memory_used, cpu_temperature) < 2 OR regr_sxx(memory_used, cpu_temperature) = 0 OR regr_syy(memory_used, cpu_temperature) = 0 THEN NULL ELSE round(regr_sxy(memory_used, cpu_temperature) / sqrt(regr_sxx(memory_used, cpu_temperature) * regr_syy(memory_used, cpu_temperature)), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'cpu_temperature' AS metric1, 'gpu_clock' AS metric2, CASE WHEN regr_count(gpu_clock, cpu_temperature) < 2 OR regr_sxx(gpu_clock, cpu_temperature) = 0 OR regr_syy(gpu_clock, cpu_temperature) = 0 THEN NULL ELSE round(regr_sxy(gpu_clock, cpu_temperature) / sqrt(regr_sxx(gpu_clock, cpu_temperature) * regr_syy(gpu_clock, cpu_temperature)), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'gpu_load' AS metric1, 'gpu_temperature' AS metric2, CASE WHEN regr_count(gpu_temperature, gpu_load) < 2 OR regr_sxx(gpu_temperature, gpu_load) = 0 OR regr_syy(gpu_temperature, gpu_load) = 0 THEN NULL ELSE round(regr_sxy(gpu_temperature, gpu_load) / sqrt(regr_sxx(gpu_temperature, gpu_load) * regr_syy(gpu_temperature, gpu_load)), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'gpu_load' AS metric1, 'cpu_temperature' AS metric2, CASE WHEN regr_count(cpu_temperature, gpu_load) < 2 OR regr_sxx(cpu_temperature, gpu_load) = 0 OR regr_syy(cpu_temperature, gpu_load) = 0 THEN NULL ELSE round(regr_sxy(cpu_temperature, gpu_load) / sqrt(regr_sxx(cpu_temperature, gpu_load) * regr_syy(cpu_temperature, gpu_load)), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'gpu_load' AS metric1, 'board_power_draw' AS metric2, CASE WHEN regr_count(board_power_draw, gpu_load) < 2 OR regr_sxx(board_power_draw, gpu_load) = 0 OR regr_syy(board_power_draw, gpu_load) = 0 THEN NULL ELSE round(regr_sxy(board_power_draw, gpu_load) / sqrt(regr_sxx(board_power_draw, gpu_load) * regr_syy(board_power_draw, gpu_load)), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'gpu_load' AS metric1, 'memory_used' AS metric2, CASE WHEN regr_count(memory_used, gpu_load) < 2 OR regr_sxx(memory_used, gpu_load) = 0 OR regr_syy(memory_used, gpu_load) = 0 THEN NULL ELSE round(regr_sxy(memory_used, gpu_load) / sqrt(regr_sxx(memory_used, gpu_load) * regr_syy(memory_used, gpu_load)), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'gpu_load' AS metric1, 'gpu_clock' AS metric2, CASE WHEN regr_count(gpu_clock, gpu_load) < 2 OR regr_sxx(gpu_clock, gpu_load) = 0 OR regr_syy(gpu_clock, gpu_load) = 0 THEN NULL ELSE round(regr_sxy(gpu_clock, gpu_load) / sqrt(regr_sxx(gpu_clock, gpu_load) * regr_syy(gpu_clock, gpu_load)), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'board_power_draw' AS metric1, 'gpu_temperature' AS metric2, CASE WHEN regr_count(gpu_temperature, board_power_draw) < 2 OR regr_sxx(gpu_temperature, board_power_draw) = 0 OR regr_syy(gpu_temperature, board_power_draw) = 0 THEN NULL ELSE round(regr_sxy(gpu_temperature, board_power_draw) / sqrt(regr_sxx(gpu_temperature, board_power_draw) * regr_syy(gpu_temperature, board_power_draw)), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'board_power_draw' AS metric1, 'cpu_temperature' AS metric2, CASE WHEN regr_count(cpu_temperature, board_power_draw) < 2 OR regr_sxx(cpu_temperature, board_power_draw) = 0 OR regr_syy(cpu_temperature, board_power_draw) = 0 THEN NULL ELSE round(regr_sxy(cpu_temperature, board_power_draw) / sqrt(regr_sxx(cpu_temperature, board_power_draw) * regr_syy(cpu_temperature, board_power_draw)), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'board_power_draw' AS metric1, 'gpu_load' AS metric2, CASE WHEN regr_count(gpu_load, board_power_draw) < 2 OR regr_sxx(gpu_load, board_power_draw) = 0 OR regr_syy(gpu_load, board_power_draw) = 0 THEN NULL ELSE round(regr_sxy(gpu_load, board_power_draw) / sqrt(regr_sxx(gpu_load, board_power_draw) * regr_syy(gpu_load, board_power_draw)), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'board_power_draw' AS metric1, 'memory_used' AS metric2, CASE WHEN regr_count(memory_used, board_power_draw) < 2 OR regr_sxx(memory_used, board_power_draw) = 0 OR regr_syy(memory_used, board_power_draw) = 0 THEN NULL ELSE round(regr_sxy(memory_used, board_power_draw) / sqrt(regr_sxx(memory_used, board_power_draw) * regr_syy(memory_used, board_power_draw)), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'board_power_draw' AS metric1, 'gpu_clock' AS metric2, CASE WHEN regr_count(gpu_clock, board_power_draw) < 2 OR regr_sxx(gpu_clock, board_power_draw) = 0 OR regr_syy(gpu_clock, board_power_draw) = 0 THEN NULL ELSE round(regr_sxy(gpu_clock, board_power_draw) / sqrt(regr_sxx(gpu_clock, board_power_draw) * regr_syy(gpu_clock, board_power_draw)), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'memory_used' AS metric1, 'gpu_temperature' AS metric2, CASE WHEN regr_count(gpu_temperature, memory_used) < 2 OR regr_sxx(gpu_temperature, memory_used) = 0 OR regr_syy(gpu_temperature, memory_used) = 0 THEN NULL ELSE round(regr_sxy(gpu_temperature, memory_used) / sqrt(regr_sxx(gpu_temperature, memory_used) * regr_syy(gpu_temperature, memory_used)), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'memory_used' AS metric1, 'cpu_temperature' AS metric2, CASE WHEN regr_count(cpu_temperature, memory_used) < 2 OR regr_sxx(cpu_temperature, memory_used) = 0 OR regr_syy(cpu_temperature, memory_used) = 0 THEN NULL ELSE round(regr_sxy(cpu_temperature, memory_used) / sqrt(regr_sxx(cpu_temperature, memory_used) * regr_syy(cpu_temperature, memory_used)), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'memory_used' AS metric1, 'gpu_load' AS metric2, CASE WHEN regr_count(gpu_load, memory_used) < 2 OR regr_sxx(gpu_load, memory_used) = 0 OR regr_syy(gpu_load, memory_used) = 0 THEN NULL ELSE round(regr_sxy(gpu_load, memory_used) / sqrt(regr_sxx(gpu_load, memory_used) * regr_syy(gpu_load, memory_used)), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'memory_used' AS metric1, 'board_power_draw' AS metric2, CASE WHEN regr_count(board_power_draw, memory_used) < 2 OR regr_sxx(board_power_draw, memory_used) = 0 OR regr_syy(board_power_draw, memory_used) = 0 THEN NULL ELSE round(regr_sxy(board_power_draw, memory_used) / sqrt(regr_sxx(board_power_draw, memory_used) * regr_syy(board_power_draw, memory_used)), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'memory_used' AS metric1, 'gpu_clock' AS metric2, CASE WHEN regr_count(gpu_clock, memory_used) < 2 OR regr_sxx(gpu_clock, memory_used) = 0 OR regr_syy(gpu_clock, memory_used) = 0 THEN NULL ELSE round(regr_sxy(gpu_clock, memory_used) / sqrt(regr_sxx(gpu_clock, memory_used) * regr_syy(gpu_clock, memory_used)), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'gpu_clock' AS metric1, 'gpu_temperature' AS metric2, CASE WHEN regr_count(gpu_temperature, gpu_clock) < 2 OR regr_sxx(gpu_temperature, gpu_clock) = 0 OR regr_syy(gpu_temperature, gpu_clock) = 0 THEN NULL ELSE round(regr_sxy(gpu_temperature, gpu_clock) / sqrt(regr_sxx(gpu_temperature, gpu_clock) * regr_syy(gpu_temperature, gpu_clock)), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'gpu_clock' AS metric1, 'cpu_temperature' AS metric2, CASE WHEN regr_count(cpu_temperature, gpu_clock) < 2 OR regr_sxx(cpu_temperature, gpu_clock) = 0 OR regr_syy(cpu_temperature, gpu_clock) = 0 THEN NULL ELSE round(regr_sxy(cpu_temperature, gpu_clock) / sqrt(regr_sxx(cpu_temperature, gpu_clock) * regr_syy(cpu_temperature, gpu_clock)), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'gpu_clock' AS metric1, 'gpu_load' AS metric2, CASE WHEN regr_count(gpu_load, gpu_clock) < 2 OR regr_sxx(gpu_load, gpu_clock) = 0 OR regr_syy(gpu_load, gpu_clock) = 0 THEN NULL ELSE round(regr_sxy(gpu_load, gpu_clock) / sqrt(regr_sxx(gpu_load, gpu_clock) * regr_syy(gpu_load, gpu_clock)), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'gpu_clock' AS metric1, 'board_power_draw' AS metric2, CASE WHEN regr_count(board_power_draw, gpu_clock) < 2 OR regr_sxx(board_power_draw, gpu_clock) = 0 OR regr_syy(board_power_draw, gpu_clock) = 0 THEN NULL ELSE round(regr_sxy(board_power_draw, gpu_clock) / sqrt(regr_sxx(board_power_draw, gpu_clock) * regr_syy(board_power_draw, gpu_clock)), 4) END AS correlation FROM s GROUP BY device_id
UNION ALL
SELECT device_id, 'gpu_clock' AS metric1, 'memory_used' AS metric2, CASE WHEN regr_count(memory_used, gpu_clock) < 2 OR regr_sxx(memory_used, gpu_clock) = 0 OR regr_syy(memory_used, gpu_clock) = 0 THEN NULL ELSE round(regr_sxy(memory_used, gpu_clock) / sqrt(regr_sxx(memory_used, gpu_clock) * regr_syy(memory_used, gpu_clock)), 4) END AS correlation FROM s GROUP BY device_id
