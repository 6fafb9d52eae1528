-- Per branch region: distinct applications, decided ones, defaults and the default rate.
WITH apps AS (
  SELECT application_id, any_value(region) AS region, any_value(defaulted) AS defaulted
  FROM credit_applications GROUP BY application_id
)
SELECT region,
       CAST(count(*) AS BIGINT) AS n_applications,
       CAST(count(defaulted) AS BIGINT) AS n_decided,
       CAST(count(*) FILTER (WHERE defaulted = 1) AS BIGINT) AS n_defaulted,
       CASE WHEN count(defaulted) > 0 THEN count(*) FILTER (WHERE defaulted = 1) / count(defaulted)::DOUBLE END AS default_rate
FROM apps
GROUP BY region
