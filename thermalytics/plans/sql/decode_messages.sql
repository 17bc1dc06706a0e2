-- Every topic record decoded, with a status for undecodable ones.
WITH raw AS (
  SELECT partition, "offset", timezone('UTC', "timestamp") AS broker_timestamp,
    CASE WHEN key IS NOT NULL THEN decode(key) END AS device_id, TRY(decode(value)) AS v
  FROM sensor_messages
), j0 AS (
  SELECT partition, "offset", broker_timestamp, device_id, CASE WHEN json_valid(v) THEN v END AS v FROM raw
), j AS (
  SELECT *, coalesce(json_type(v) = 'OBJECT', false) AS good FROM j0
), t AS (
  SELECT *, CASE WHEN good THEN coalesce(CASE WHEN regexp_full_match(json_extract_string(v, '$.timestamp'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(json_extract_string(v, '$.timestamp'), '%Y-%m-%dT%H:%M:%S') END,
                                           CASE WHEN regexp_full_match(json_extract_string(v, '$.Date'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(json_extract_string(v, '$.Date'), '%Y-%m-%d %H:%M:%S') END) END AS ts0 FROM j
), decoded AS (
  SELECT partition, "offset", broker_timestamp, device_id,
    CASE WHEN NOT good THEN 'bad_json' WHEN ts0 IS NULL THEN 'no_time' ELSE 'ok' END AS status,
    ts0 AS ts,
    CASE WHEN ts0 IS NOT NULL THEN CASE WHEN json_type(v, '$."GPU Clock"') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND isfinite(CAST(json_extract(v, '$."GPU Clock"') AS DOUBLE)) THEN CAST(json_extract(v, '$."GPU Clock"') AS DOUBLE) END END AS gpu_clock,
    CASE WHEN ts0 IS NOT NULL THEN CASE WHEN json_type(v, '$."Memory Clock"') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND isfinite(CAST(json_extract(v, '$."Memory Clock"') AS DOUBLE)) THEN CAST(json_extract(v, '$."Memory Clock"') AS DOUBLE) END END AS memory_clock,
    CASE WHEN ts0 IS NOT NULL THEN CASE WHEN json_type(v, '$."GPU Temperature"') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND isfinite(CAST(json_extract(v, '$."GPU Temperature"') AS DOUBLE)) THEN CAST(json_extract(v, '$."GPU Temperature"') AS DOUBLE) END END AS gpu_temperature,
    CASE WHEN ts0 IS NOT NULL THEN CASE WHEN json_type(v, '$."Hot Spot"') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND isfinite(CAST(json_extract(v, '$."Hot Spot"') AS DOUBLE)) THEN CAST(json_extract(v, '$."Hot Spot"') AS DOUBLE) END END AS hot_spot,
    CASE WHEN ts0 IS NOT NULL THEN CASE WHEN json_type(v, '$."Memory Temperature"') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND isfinite(CAST(json_extract(v, '$."Memory Temperature"') AS DOUBLE)) THEN CAST(json_extract(v, '$."Memory Temperature"') AS DOUBLE) END END AS memory_temperature,
    CASE WHEN ts0 IS NOT NULL THEN CASE WHEN json_type(v, '$."Fan 1 Speed (%)"') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND isfinite(CAST(json_extract(v, '$."Fan 1 Speed (%)"') AS DOUBLE)) THEN CAST(json_extract(v, '$."Fan 1 Speed (%)"') AS DOUBLE) END END AS fan_1_speed_pct,
    CASE WHEN ts0 IS NOT NULL THEN CASE WHEN json_type(v, '$."Fan 1 Speed (RPM)"') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND isfinite(CAST(json_extract(v, '$."Fan 1 Speed (RPM)"') AS DOUBLE)) THEN CAST(json_extract(v, '$."Fan 1 Speed (RPM)"') AS DOUBLE) END END AS fan_1_speed_rpm,
    CASE WHEN ts0 IS NOT NULL THEN CASE WHEN json_type(v, '$."Fan 2 Speed (%)"') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND isfinite(CAST(json_extract(v, '$."Fan 2 Speed (%)"') AS DOUBLE)) THEN CAST(json_extract(v, '$."Fan 2 Speed (%)"') AS DOUBLE) END END AS fan_2_speed_pct,
    CASE WHEN ts0 IS NOT NULL THEN CASE WHEN json_type(v, '$."Fan 2 Speed (RPM)"') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND isfinite(CAST(json_extract(v, '$."Fan 2 Speed (RPM)"') AS DOUBLE)) THEN CAST(json_extract(v, '$."Fan 2 Speed (RPM)"') AS DOUBLE) END END AS fan_2_speed_rpm,
    CASE WHEN ts0 IS NOT NULL THEN CASE WHEN json_type(v, '$."Memory Used"') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND isfinite(CAST(json_extract(v, '$."Memory Used"') AS DOUBLE)) THEN CAST(json_extract(v, '$."Memory Used"') AS DOUBLE) END END AS memory_used,
    CASE WHEN ts0 IS NOT NULL THEN CASE WHEN json_type(v, '$."GPU Load"') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND isfinite(CAST(json_extract(v, '$."GPU Load"') AS DOUBLE)) THEN CAST(json_extract(v, '$."GPU Load"') AS DOUBLE) END END AS gpu_load,
    CASE WHEN ts0 IS NOT NULL THEN CASE WHEN json_type(v, '$."Memory Controller Load"') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND isfinite(CAST(json_extract(v, '$."Memory Controller Load"') AS DOUBLE)) THEN CAST(json_extract(v, '$."Memory Controller Load"') AS DOUBLE) END END AS memory_controller_load,
    CASE WHEN ts0 IS NOT NULL THEN CASE WHEN json_type(v, '$."Video Engine Load"') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND isfinite(CAST(json_extract(v, '$."Video Engine Load"') AS DOUBLE)) THEN CAST(json_extract(v, '$."Video Engine Load"') AS DOUBLE) END END AS video_engine_load,
    CASE WHEN ts0 IS NOT NULL THEN CASE WHEN json_type(v, '$."Bus Interface Load"') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND isfinite(CAST(json_extract(v, '$."Bus Interface Load"') AS DOUBLE)) THEN CAST(json_extract(v, '$."Bus Interface Load"') AS DOUBLE) END END AS bus_interface_load,
    CASE WHEN ts0 IS NOT NULL THEN CASE WHEN json_type(v, '$."Board Power Draw"') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND isfinite(CAST(json_extract(v, '$."Board Power Draw"') AS DOUBLE)) THEN CAST(json_extract(v, '$."Board Power Draw"') AS DOUBLE) END END AS board_power_draw,
    CASE WHEN ts0 IS NOT NULL THEN CASE WHEN json_type(v, '$."GPU Chip Power Draw"') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND isfinite(CAST(json_extract(v, '$."GPU Chip Power Draw"') AS DOUBLE)) THEN CAST(json_extract(v, '$."GPU Chip Power Draw"') AS DOUBLE) END END AS gpu_chip_power_draw,
    CASE WHEN ts0 IS NOT NULL THEN CASE WHEN json_type(v, '$."MVDDC Power Draw"') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND isfinite(CAST(json_extract(v, '$."MVDDC Power Draw"') AS DOUBLE)) THEN CAST(json_extract(v, '$."MVDDC Power Draw"') AS DOUBLE) END END AS mvddc_power_draw,
    CASE WHEN ts0 IS NOT NULL THEN CASE WHEN json_type(v, '$."PWR_SRC Power Draw"') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND isfinite(CAST(json_extract(v, '$."PWR_SRC Power Draw"') AS DOUBLE)) THEN CAST(json_extract(v, '$."PWR_SRC Power Draw"') AS DOUBLE) END END AS pwr_src_power_draw,
    CASE WHEN ts0 IS NOT NULL THEN CASE WHEN json_type(v, '$."PWR_SRC Voltage"') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND isfinite(CAST(json_extract(v, '$."PWR_SRC Voltage"') AS DOUBLE)) THEN CAST(json_extract(v, '$."PWR_SRC Voltage"') AS DOUBLE) END END AS pwr_src_voltage,
    CASE WHEN ts0 IS NOT NULL THEN CASE WHEN json_type(v, '$."PCIe Slot Power"') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND isfinite(CAST(json_extract(v, '$."PCIe Slot Power"') AS DOUBLE)) THEN CAST(json_extract(v, '$."PCIe Slot Power"') AS DOUBLE) END END AS pcie_slot_power,
    CASE WHEN ts0 IS NOT NULL THEN CASE WHEN json_type(v, '$."PCIe Slot Voltage"') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND isfinite(CAST(json_extract(v, '$."PCIe Slot Voltage"') AS DOUBLE)) THEN CAST(json_extract(v, '$."PCIe Slot Voltage"') AS DOUBLE) END END AS pcie_slot_voltage,
    CASE WHEN ts0 IS NOT NULL THEN CASE WHEN json_type(v, '$."8-Pin #1 Power"') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND isfinite(CAST(json_extract(v, '$."8-Pin #1 Power"') AS DOUBLE)) THEN CAST(json_extract(v, '$."8-Pin #1 Power"') AS DOUBLE) END END AS "8-pin_1_power",
    CASE WHEN ts0 IS NOT NULL THEN CASE WHEN json_type(v, '$."8-Pin #1 Voltage"') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND isfinite(CAST(json_extract(v, '$."8-Pin #1 Voltage"') AS DOUBLE)) THEN CAST(json_extract(v, '$."8-Pin #1 Voltage"') AS DOUBLE) END END AS "8-pin_1_voltage",
    CASE WHEN ts0 IS NOT NULL THEN CASE WHEN json_type(v, '$."8-Pin #2 Power"') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND isfinite(CAST(json_extract(v, '$."8-Pin #2 Power"') AS DOUBLE)) THEN CAST(json_extract(v, '$."8-Pin #2 Power"') AS DOUBLE) END END AS "8-pin_2_power",
    CASE WHEN ts0 IS NOT NULL THEN CASE WHEN json_type(v, '$."8-Pin #2 Voltage"') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND isfinite(CAST(json_extract(v, '$."8-Pin #2 Voltage"') AS DOUBLE)) THEN CAST(json_extract(v, '$."8-Pin #2 Voltage"') AS DOUBLE) END END AS "8-pin_2_voltage",
    CASE WHEN ts0 IS NOT NULL THEN CASE WHEN json_type(v, '$."8-Pin #3 Power"') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND isfinite(CAST(json_extract(v, '$."8-Pin #3 Power"') AS DOUBLE)) THEN CAST(json_extract(v, '$."8-Pin #3 Power"') AS DOUBLE) END END AS "8-pin_3_power",
    CASE WHEN ts0 IS NOT NULL THEN CASE WHEN json_type(v, '$."8-Pin #3 Voltage"') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND isfinite(CAST(json_extract(v, '$."8-Pin #3 Voltage"') AS DOUBLE)) THEN CAST(json_extract(v, '$."8-Pin #3 Voltage"') AS DOUBLE) END END AS "8-pin_3_voltage",
    CASE WHEN ts0 IS NOT NULL THEN CASE WHEN json_type(v, '$."Power Consumption (%)"') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND isfinite(CAST(json_extract(v, '$."Power Consumption (%)"') AS DOUBLE)) THEN CAST(json_extract(v, '$."Power Consumption (%)"') AS DOUBLE) END END AS power_consumption_pct,
    CASE WHEN ts0 IS NOT NULL THEN CASE WHEN json_type(v, '$."PerfCap Reason"') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND isfinite(CAST(json_extract(v, '$."PerfCap Reason"') AS DOUBLE)) THEN CAST(json_extract(v, '$."PerfCap Reason"') AS DOUBLE) END END AS perfcap_reason,
    CASE WHEN ts0 IS NOT NULL THEN CASE WHEN json_type(v, '$."GPU Voltage"') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND isfinite(CAST(json_extract(v, '$."GPU Voltage"') AS DOUBLE)) THEN CAST(json_extract(v, '$."GPU Voltage"') AS DOUBLE) END END AS gpu_voltage,
    CASE WHEN ts0 IS NOT NULL THEN CASE WHEN json_type(v, '$."CPU Temperature"') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND isfinite(CAST(json_extract(v, '$."CPU Temperature"') AS DOUBLE)) THEN CAST(json_extract(v, '$."CPU Temperature"') AS DOUBLE) END END AS cpu_temperature,
    CASE WHEN ts0 IS NOT NULL THEN CASE WHEN json_type(v, '$."System Memory Used"') IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND isfinite(CAST(json_extract(v, '$."System Memory Used"') AS DOUBLE)) THEN CAST(json_extract(v, '$."System Memory Used"') AS DOUBLE) END END AS system_memory_used
  FROM t
), ok AS (SELECT * FROM decoded WHERE status = 'ok')
SELECT partition, "offset", broker_timestamp, device_id, status, ts, gpu_temperature, cpu_temperature, hot_spot, gpu_load, board_power_draw, memory_used, system_memory_used, gpu_clock, memory_clock FROM decoded
