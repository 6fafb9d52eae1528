-- Loan rows raw, whole-row distinct, distinct with an outcome, and also with all six features.
WITH d AS (
  SELECT *, count(*) AS copies FROM credit_applications GROUP BY ALL
)
SELECT CAST(sum(copies) AS BIGINT) AS rows_raw,
       CAST(count(*) AS BIGINT) AS rows_distinct,
       CAST(count(*) FILTER (WHERE defaulted IS NOT NULL) AS BIGINT) AS rows_labelled,
       CAST(count(*) FILTER (WHERE defaulted IS NOT NULL
           AND age IS NOT NULL
           AND annual_income IS NOT NULL AND NOT isnan(annual_income)
           AND debt_ratio IS NOT NULL AND NOT isnan(debt_ratio)
           AND open_credit_lines IS NOT NULL
           AND late_payments_2y IS NOT NULL
           AND loan_amount IS NOT NULL AND NOT isnan(loan_amount)) AS BIGINT) AS rows_usable
FROM d
