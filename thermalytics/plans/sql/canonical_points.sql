-- Curated field names renamed to generic sensor names; the latest write wins across spellings.
WITH p AS (
  SELECT measurement, device_id, field, timezone('UTC', ts) AS ts, arg_max(value, write_seq) AS value,
         arg_max(loader, write_seq) AS loader, max(write_seq) AS write_seq
  FROM metric_points GROUP BY measurement, device_id, field, ts
), names AS (
  SELECT curated_name AS cur,
    lower(replace(replace(replace(replace(replace(header_name, ' ', '_'), '(', ''), ')', ''), '#', ''), '%', 'pct')) AS gen
  FROM sensor_catalog WHERE curated_name IS NOT NULL
), r AS (SELECT p.device_id, coalesce(names.gen, p.field) AS field, p.ts, p.value, p.write_seq FROM p LEFT JOIN names ON p.field = names.cur)
SELECT device_id, field, ts, arg_max(value, write_seq) AS value, max(write_seq) AS write_seq FROM r GROUP BY ALL
