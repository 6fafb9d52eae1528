-- 70/30 train/test assignment by the salted MD5 of the tract id.
SELECT tract_id,
       CAST(concat('0x', substr(md5(concat('split42:', CAST(tract_id AS VARCHAR))), 1, 8)) AS BIGINT) % 100 < 70 AS is_train
FROM housing_tracts
