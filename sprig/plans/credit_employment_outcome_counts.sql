-- Rows per (employment, defaulted) pair as stored; NULL is its own group.
SELECT employment, defaulted, CAST(count(*) AS BIGINT) AS n
FROM credit_applications
GROUP BY employment, defaulted
