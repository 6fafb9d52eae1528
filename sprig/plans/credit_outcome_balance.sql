-- Rows, distinct applications and share of distinct applications per outcome value.
SELECT defaulted,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT application_id) AS BIGINT) AS n_applications,
       count(DISTINCT application_id) / (SELECT count(DISTINCT application_id) FROM credit_applications)::DOUBLE AS share
FROM credit_applications
GROUP BY defaulted
