-- Housing rows raw, whole-row distinct, and distinct and complete.
WITH d AS (SELECT *, count(*) AS copies FROM housing_tracts GROUP BY ALL)
SELECT CAST(sum(copies) AS BIGINT) AS rows_raw,
       CAST(count(*) AS BIGINT) AS rows_distinct,
       CAST(count(*) FILTER (WHERE tract_id IS NOT NULL AND district IS NOT NULL
  AND crime_rate IS NOT NULL AND NOT isnan(crime_rate) AND zoned_pct IS NOT NULL AND NOT isnan(zoned_pct)
  AND industry_pct IS NOT NULL AND NOT isnan(industry_pct) AND river_flag IS NOT NULL
  AND nox_ppm IS NOT NULL AND NOT isnan(nox_ppm) AND avg_rooms IS NOT NULL AND NOT isnan(avg_rooms)
  AND old_units_pct IS NOT NULL AND NOT isnan(old_units_pct) AND employment_dist IS NOT NULL AND NOT isnan(employment_dist)
  AND highway_index IS NOT NULL AND tax_rate IS NOT NULL AND NOT isnan(tax_rate)
  AND pupil_teacher IS NOT NULL AND NOT isnan(pupil_teacher) AND green_pct IS NOT NULL AND NOT isnan(green_pct)
  AND low_income_pct IS NOT NULL AND NOT isnan(low_income_pct) AND median_value IS NOT NULL AND NOT isnan(median_value)) AS BIGINT) AS rows_complete
FROM d
