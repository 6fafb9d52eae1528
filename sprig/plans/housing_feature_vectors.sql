-- Each housing row's 13 mean-imputed features as one list of doubles, with the label.
WITH m AS (
  SELECT avg(CASE WHEN NOT isnan(crime_rate) THEN CAST(crime_rate AS DOUBLE) END) AS m_crime_rate,
         avg(CASE WHEN NOT isnan(zoned_pct) THEN CAST(zoned_pct AS DOUBLE) END) AS m_zoned_pct,
         avg(CASE WHEN NOT isnan(industry_pct) THEN CAST(industry_pct AS DOUBLE) END) AS m_industry_pct,
         avg(river_flag) AS m_river_flag,
         avg(CASE WHEN NOT isnan(nox_ppm) THEN CAST(nox_ppm AS DOUBLE) END) AS m_nox_ppm,
         avg(CASE WHEN NOT isnan(avg_rooms) THEN CAST(avg_rooms AS DOUBLE) END) AS m_avg_rooms,
         avg(CASE WHEN NOT isnan(old_units_pct) THEN CAST(old_units_pct AS DOUBLE) END) AS m_old_units_pct,
         avg(CASE WHEN NOT isnan(employment_dist) THEN CAST(employment_dist AS DOUBLE) END) AS m_employment_dist,
         avg(highway_index) AS m_highway_index,
         avg(CASE WHEN NOT isnan(tax_rate) THEN CAST(tax_rate AS DOUBLE) END) AS m_tax_rate,
         avg(CASE WHEN NOT isnan(pupil_teacher) THEN CAST(pupil_teacher AS DOUBLE) END) AS m_pupil_teacher,
         avg(CASE WHEN NOT isnan(green_pct) THEN CAST(green_pct AS DOUBLE) END) AS m_green_pct,
         avg(CASE WHEN NOT isnan(low_income_pct) THEN CAST(low_income_pct AS DOUBLE) END) AS m_low_income_pct
  FROM housing_tracts
)
SELECT tract_id, [CAST(CASE WHEN crime_rate IS NULL OR isnan(crime_rate) THEN CAST(m_crime_rate AS FLOAT) ELSE crime_rate END AS DOUBLE), CAST(CASE WHEN zoned_pct IS NULL OR isnan(zoned_pct) THEN CAST(m_zoned_pct AS FLOAT) ELSE zoned_pct END AS DOUBLE), CAST(CASE WHEN industry_pct IS NULL OR isnan(industry_pct) THEN CAST(m_industry_pct AS FLOAT) ELSE industry_pct END AS DOUBLE), CAST(CASE WHEN river_flag IS NULL THEN CAST(trunc(m_river_flag) AS INTEGER) ELSE river_flag END AS DOUBLE), CAST(CASE WHEN nox_ppm IS NULL OR isnan(nox_ppm) THEN CAST(m_nox_ppm AS FLOAT) ELSE nox_ppm END AS DOUBLE), CAST(CASE WHEN avg_rooms IS NULL OR isnan(avg_rooms) THEN CAST(m_avg_rooms AS FLOAT) ELSE avg_rooms END AS DOUBLE), CAST(CASE WHEN old_units_pct IS NULL OR isnan(old_units_pct) THEN CAST(m_old_units_pct AS FLOAT) ELSE old_units_pct END AS DOUBLE), CAST(CASE WHEN employment_dist IS NULL OR isnan(employment_dist) THEN CAST(m_employment_dist AS FLOAT) ELSE employment_dist END AS DOUBLE), CAST(CASE WHEN highway_index IS NULL THEN CAST(trunc(m_highway_index) AS INTEGER) ELSE highway_index END AS DOUBLE), CAST(CASE WHEN tax_rate IS NULL OR isnan(tax_rate) THEN CAST(m_tax_rate AS FLOAT) ELSE tax_rate END AS DOUBLE), CAST(CASE WHEN pupil_teacher IS NULL OR isnan(pupil_teacher) THEN CAST(m_pupil_teacher AS FLOAT) ELSE pupil_teacher END AS DOUBLE), CAST(CASE WHEN green_pct IS NULL OR isnan(green_pct) THEN CAST(m_green_pct AS FLOAT) ELSE green_pct END AS DOUBLE), CAST(CASE WHEN low_income_pct IS NULL OR isnan(low_income_pct) THEN CAST(m_low_income_pct AS FLOAT) ELSE low_income_pct END AS DOUBLE)] AS features, median_value
FROM housing_tracts, m
