-- Distinct complete measurements with the label renamed.
WITH cells AS (
  SELECT file_name, line_no, line, uploaded_at,
         list_transform(string_split(line, ','), lambda c: regexp_replace(c, '^\s+|\s+$', '', 'g')) AS t
  FROM noise_lines
),
parsed AS (
  SELECT file_name, line_no,
         CASE WHEN t[1] = 'NaN' THEN CAST('NaN' AS FLOAT) WHEN regexp_full_match(t[1], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[1] AS FLOAT) END AS frequency_hz,
         CASE WHEN t[2] = 'NaN' THEN CAST('NaN' AS FLOAT) WHEN regexp_full_match(t[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[2] AS FLOAT) END AS angle_deg,
         CASE WHEN t[3] = 'NaN' THEN CAST('NaN' AS FLOAT) WHEN regexp_full_match(t[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[3] AS FLOAT) END AS chord_m,
         CASE WHEN t[4] = 'NaN' THEN CAST('NaN' AS FLOAT) WHEN regexp_full_match(t[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[4] AS FLOAT) END AS velocity_ms,
         CASE WHEN t[5] = 'NaN' THEN CAST('NaN' AS FLOAT) WHEN regexp_full_match(t[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[5] AS FLOAT) END AS suction_thickness_m,
         CASE WHEN t[6] = 'NaN' THEN CAST('NaN' AS FLOAT) WHEN regexp_full_match(t[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t[6] AS FLOAT) END AS sound_db
  FROM cells
  WHERE line_no <> 1 AND NOT regexp_matches(line, '^\s*$')
)
SELECT DISTINCT frequency_hz, angle_deg, chord_m, velocity_ms, suction_thickness_m,
       sound_db AS sound_level_db
FROM parsed
WHERE frequency_hz IS NOT NULL AND NOT isnan(frequency_hz) AND angle_deg IS NOT NULL AND NOT isnan(angle_deg) AND chord_m IS NOT NULL AND NOT isnan(chord_m) AND velocity_ms IS NOT NULL AND NOT isnan(velocity_ms) AND suction_thickness_m IS NOT NULL AND NOT isnan(suction_thickness_m) AND sound_db IS NOT NULL AND NOT isnan(sound_db)
