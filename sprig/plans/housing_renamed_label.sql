-- The housing table with its label renamed median_value_k.
SELECT tract_id, district, crime_rate, zoned_pct, industry_pct, river_flag, nox_ppm, avg_rooms,
       old_units_pct, employment_dist, highway_index, tax_rate, pupil_teacher, green_pct,
       low_income_pct, median_value AS median_value_k
FROM housing_tracts
