-- The housing table, as written and read back.
SELECT * FROM housing_tracts
