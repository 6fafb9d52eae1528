-- Upload quality per rig (folder of the file name) and UTC upload month, from the
-- per-file validation report.
WITH report AS (
WITH cells AS (
  SELECT file_name, line_no, line, uploaded_at,
         len(string_split(line, ',')) AS nf,
         list_transform(string_split(line, ','), lambda c: regexp_replace(c, '^\s+|\s+$', '', 'g')) AS t
  FROM noise_lines
),
marked AS (
  SELECT file_name, uploaded_at, nf,
         line_no = 1 AS hdr,
         line_no <> 1 AND regexp_matches(line, '^\s*$') AS blank,
         line_no <> 1 AND NOT regexp_matches(line, '^\s*$') AS is_row,
         CASE WHEN t[1] = 'NaN' THEN CAST('NaN' AS FLOAT) WHEN regexp_full_match(t[1], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[1] AS FLOAT) END AS v1,
         CASE WHEN t[2] = 'NaN' THEN CAST('NaN' AS FLOAT) WHEN regexp_full_match(t[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[2] AS FLOAT) END AS v2,
         CASE WHEN t[3] = 'NaN' THEN CAST('NaN' AS FLOAT) WHEN regexp_full_match(t[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[3] AS FLOAT) END AS v3,
         CASE WHEN t[4] = 'NaN' THEN CAST('NaN' AS FLOAT) WHEN regexp_full_match(t[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[4] AS FLOAT) END AS v4,
         CASE WHEN t[5] = 'NaN' THEN CAST('NaN' AS FLOAT) WHEN regexp_full_match(t[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[5] AS FLOAT) END AS v5,
         CASE WHEN t[6] = 'NaN' THEN CAST('NaN' AS FLOAT) WHEN regexp_full_match(t[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[6] AS FLOAT) END AS v6
  FROM cells
),
counted AS (
  SELECT *,
         (v1 IS NULL)::INT + (v2 IS NULL)::INT + (v3 IS NULL)::INT
           + (v4 IS NULL)::INT + (v5 IS NULL)::INT + (v6 IS NULL)::INT AS n_null,
         coalesce(isnan(v1), false)::INT + coalesce(isnan(v2), false)::INT + coalesce(isnan(v3), false)::INT
           + coalesce(isnan(v4), false)::INT + coalesce(isnan(v5), false)::INT + coalesce(isnan(v6), false)::INT AS n_nan
  FROM marked
)
SELECT file_name,
       max(uploaded_at) AS uploaded_at,
       bool_or(hdr) AS has_header,
       CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE is_row) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE blank) AS BIGINT) AS n_blank,
       CAST(count(*) FILTER (WHERE is_row AND nf < 6) AS BIGINT) AS n_short,
       CAST(count(*) FILTER (WHERE is_row AND nf > 6) AS BIGINT) AS n_long,
       CAST(coalesce(sum(n_null) FILTER (WHERE is_row), 0) AS BIGINT) AS n_null_cells,
       CAST(coalesce(sum(n_nan) FILTER (WHERE is_row), 0) AS BIGINT) AS n_nan_cells,
       CAST(count(*) FILTER (WHERE is_row AND n_null + n_nan = 0) AS BIGINT) AS n_complete
FROM counted
GROUP BY file_name
)
SELECT CASE WHEN strpos(file_name, '/') > 0 THEN split_part(file_name, '/', 1) ELSE '' END AS rig,
       strftime(uploaded_at AT TIME ZONE 'UTC', '%Y-%m') AS upload_month,
       CAST(count(*) AS BIGINT) AS n_files,
       CAST(sum(n_rows) AS BIGINT) AS n_rows,
       CAST(sum(n_complete) AS BIGINT) AS n_complete,
       CASE WHEN sum(n_rows) > 0 THEN sum(n_complete) / sum(n_rows)::DOUBLE END AS complete_share,
       CASE WHEN sum(n_rows) > 0 THEN sum(n_null_cells + n_nan_cells) / sum(n_rows)::DOUBLE END AS bad_cells_per_row
FROM report
GROUP BY ALL
