-- Median GPU temperature of every device and load band against the median device.
WITH d AS (
  SELECT device_id,
         CASE WHEN gpu_load < 10 THEN 'idle' WHEN gpu_load >= 70 THEN 'under_load' ELSE 'medium' END AS load_band,
         count(*) AS samples, quantile_cont(gpu_temperature, 0.5) AS p50_gpu_temp
  FROM gpu_samples
  WHERE gpu_load IS NOT NULL AND gpu_temperature IS NOT NULL AND NOT isnan(gpu_load) AND NOT isnan(gpu_temperature)
  GROUP BY ALL
), f AS (SELECT load_band, quantile_cont(p50_gpu_temp, 0.5) AS fleet_p50 FROM d GROUP BY ALL)
SELECT device_id, load_band, samples, p50_gpu_temp, fleet_p50, p50_gpu_temp - fleet_p50 AS difference
FROM d JOIN f USING (load_band)
