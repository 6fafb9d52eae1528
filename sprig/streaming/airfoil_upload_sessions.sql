-- Per rig: runs of uploads in which each came at most seven days after the one before.
WITH cells AS (
  SELECT file_name, uploaded_at,
         line_no <> 1 AND NOT regexp_matches(line, '^\s*$') AS is_row,
         list_transform(string_split(line, ','), lambda c: regexp_replace(c, '^\s+|\s+$', '', 'g')) AS t
  FROM noise_lines
),
files AS (
  SELECT file_name, min(uploaded_at) AS uploaded,
         count(*) FILTER (WHERE is_row) AS n_rows,
         count(*) FILTER (WHERE is_row AND len(list_filter(t[1:6], lambda c:
           regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(c AS FLOAT) IS NOT NULL)) = 6) AS n_complete
  FROM cells
  GROUP BY file_name
),
in_order AS (
  SELECT *, regexp_extract(file_name, '^(.*)/', 1, 's') AS rig FROM files
),
marked AS (
  SELECT *, coalesce(epoch_us(uploaded) - epoch_us(lag(uploaded) OVER (PARTITION BY rig ORDER BY uploaded)) > 604800000000, true) AS begins
  FROM in_order
),
numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY rig ORDER BY uploaded ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT rig, min(uploaded) AS session_start, max(uploaded) AS session_end,
       CAST(count(*) AS BIGINT) AS n_files,
       CAST(sum(n_rows) AS BIGINT) AS n_rows,
       CAST(sum(n_complete) AS BIGINT) AS n_complete
FROM numbered
GROUP BY rig, session
