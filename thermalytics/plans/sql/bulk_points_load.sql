-- Every numeric reading of accepted, dated lines as a point under its generic name; the greatest (file, line) wins.
WITH pieces AS (
  SELECT file_path, line_no, piece, k, length(piece) - length(replace(piece, '"', '')) AS q
  FROM (SELECT file_path, line_no, unnest(string_split(line, ',')) AS piece,
               unnest(range(1, len(string_split(line, ',')) + 1)) AS k FROM log_lines)
), marked AS (
  SELECT *, coalesce(sum(q) OVER (PARTITION BY file_path, line_no ORDER BY k
                                  ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS qafter
  FROM pieces
), ids AS (
  SELECT *, coalesce(sum(CASE WHEN qafter % 2 = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY file_path, line_no ORDER BY k
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cell_id
  FROM marked
), cells AS (
  SELECT file_path, line_no, cell_id, regexp_replace(replace(string_agg(piece, ',' ORDER BY k), '"', ''), '^[ \t\r]+|[ \t\r]+$', '', 'g') AS cell
  FROM ids GROUP BY ALL
), hdr AS (
  SELECT file_path, cell_id, regexp_replace(split_part(cell, '[', 1), '^[ \t\r]+|[ \t\r]+$', '', 'g') AS name FROM cells WHERE line_no = 0
), hn AS (
  SELECT file_path, count(*) AS n_cells FROM hdr GROUP BY ALL
), lastpos AS (
  SELECT file_path, name, max(cell_id) AS cid FROM hdr WHERE name <> '' GROUP BY ALL
), lstat AS (
  SELECT file_path, line_no, count(*) AS nc, bool_and(cell = '') AS all_empty FROM cells WHERE line_no >= 1 GROUP BY ALL
), classified AS (
  SELECT l.file_path, l.line_no,
    CASE WHEN regexp_replace(l.line, '^[ \t\r]+|[ \t\r]+$', '', 'g') = '' THEN 'blank' WHEN s.all_empty THEN 'empty_cells'
         WHEN hn.n_cells IS NULL OR s.nc <> hn.n_cells THEN 'cell_count' END AS reject_reason
  FROM log_lines l JOIN lstat s USING (file_path, line_no) LEFT JOIN hn USING (file_path)
  WHERE l.line_no >= 1
), rec AS (
  SELECT c.file_path, c.line_no, lp.name, c.cell
  FROM cells c JOIN classified k USING (file_path, line_no)
  JOIN lastpos lp ON lp.file_path = c.file_path AND lp.cid = c.cell_id
  WHERE k.reject_reason IS NULL
), dated AS (
  SELECT k.file_path, k.line_no, (SELECT CASE WHEN regexp_full_match(r.cell, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(r.cell, '%Y-%m-%d %H:%M:%S') END FROM rec r WHERE r.file_path = k.file_path AND r.line_no = k.line_no AND r.name = 'Date') AS ts
  FROM classified k WHERE k.reject_reason IS NULL
), samples AS (
  SELECT nullif(regexp_extract(d.file_path, 'device_id=([^/]+)', 1), '') AS device_id,
    regexp_replace(regexp_extract(d.file_path, '([^/]*)$', 1), '(\.txt)?(\.gz)?$', '') AS session_id,
    d.line_no AS seq, d.ts,
    (SELECT CASE WHEN regexp_full_match(r.cell, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r.cell AS DOUBLE) END FROM rec r WHERE r.file_path = d.file_path AND r.line_no = d.line_no AND r.name = 'GPU Temperature') AS gpu_temperature, (SELECT CASE WHEN regexp_full_match(r.cell, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r.cell AS DOUBLE) END FROM rec r WHERE r.file_path = d.file_path AND r.line_no = d.line_no AND r.name = 'CPU Temperature') AS cpu_temperature, (SELECT CASE WHEN regexp_full_match(r.cell, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r.cell AS DOUBLE) END FROM rec r WHERE r.file_path = d.file_path AND r.line_no = d.line_no AND r.name = 'Hot Spot') AS hot_spot, (SELECT CASE WHEN regexp_full_match(r.cell, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r.cell AS DOUBLE) END FROM rec r WHERE r.file_path = d.file_path AND r.line_no = d.line_no AND r.name = 'GPU Load') AS gpu_load, (SELECT CASE WHEN regexp_full_match(r.cell, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r.cell AS DOUBLE) END FROM rec r WHERE r.file_path = d.file_path AND r.line_no = d.line_no AND r.name = 'Board Power Draw') AS board_power_draw, (SELECT CASE WHEN regexp_full_match(r.cell, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r.cell AS DOUBLE) END FROM rec r WHERE r.file_path = d.file_path AND r.line_no = d.line_no AND r.name = 'Memory Used') AS memory_used, (SELECT CASE WHEN regexp_full_match(r.cell, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r.cell AS DOUBLE) END FROM rec r WHERE r.file_path = d.file_path AND r.line_no = d.line_no AND r.name = 'System Memory Used') AS system_memory_used, (SELECT CASE WHEN regexp_full_match(r.cell, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r.cell AS DOUBLE) END FROM rec r WHERE r.file_path = d.file_path AND r.line_no = d.line_no AND r.name = 'GPU Clock') AS gpu_clock, (SELECT CASE WHEN regexp_full_match(r.cell, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r.cell AS DOUBLE) END FROM rec r WHERE r.file_path = d.file_path AND r.line_no = d.line_no AND r.name = 'Memory Clock') AS memory_clock,
    d.file_path
  FROM dated d WHERE d.ts IS NOT NULL
)
SELECT 'gpu_metrics' AS measurement, device_id, field, ts, arg_max(value, file_path || chr(1) || lpad(CAST(line_no AS VARCHAR), 20, '0')) AS value
FROM (
  SELECT nullif(regexp_extract(r.file_path, 'device_id=([^/]+)', 1), '') AS device_id, lower(replace(replace(replace(replace(replace(r.name, ' ', '_'), '(', ''), ')', ''), '#', ''), '%', 'pct')) AS field, d.ts,
    CASE WHEN regexp_full_match(r.cell, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r.cell AS DOUBLE) END AS value, r.file_path, r.line_no
  FROM rec r JOIN dated d USING (file_path, line_no)
  WHERE d.ts IS NOT NULL AND r.name <> 'Date'
) WHERE value IS NOT NULL GROUP BY ALL
