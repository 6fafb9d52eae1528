-- Whole-row distinct of the housing table.
SELECT DISTINCT * FROM housing_tracts
