-- tract_id, district and median_value of every housing row.
SELECT tract_id, district, median_value FROM housing_tracts
