-- Housing rows by district, median_value (NULL first), tract_id, numbered from 1.
SELECT CAST(row_number() OVER (ORDER BY district, median_value NULLS FIRST, tract_id) AS BIGINT) AS row_no,
       tract_id, district, median_value
FROM housing_tracts
