-- Missing values per column of the loan table (NULL, or NaN in double columns).
SELECT col_no, column_name, data_type, n_missing, n_missing > 0 AS has_missing
FROM (
  SELECT 1 AS col_no, 'application_id' AS column_name, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE application_id IS NULL) AS BIGINT) AS n_missing FROM credit_applications
  UNION ALL SELECT 2, 'applied_at', 'timestamp', CAST(count(*) FILTER (WHERE applied_at IS NULL) AS BIGINT) FROM credit_applications
  UNION ALL SELECT 3, 'received_at', 'timestamp', CAST(count(*) FILTER (WHERE received_at IS NULL) AS BIGINT) FROM credit_applications
  UNION ALL SELECT 4, 'region', 'string', CAST(count(*) FILTER (WHERE region IS NULL) AS BIGINT) FROM credit_applications
  UNION ALL SELECT 5, 'employment', 'string', CAST(count(*) FILTER (WHERE employment IS NULL) AS BIGINT) FROM credit_applications
  UNION ALL SELECT 6, 'age', 'int', CAST(count(*) FILTER (WHERE age IS NULL) AS BIGINT) FROM credit_applications
  UNION ALL SELECT 7, 'annual_income', 'double', CAST(count(*) FILTER (WHERE annual_income IS NULL OR isnan(annual_income)) AS BIGINT) FROM credit_applications
  UNION ALL SELECT 8, 'debt_ratio', 'double', CAST(count(*) FILTER (WHERE debt_ratio IS NULL OR isnan(debt_ratio)) AS BIGINT) FROM credit_applications
  UNION ALL SELECT 9, 'open_credit_lines', 'int', CAST(count(*) FILTER (WHERE open_credit_lines IS NULL) AS BIGINT) FROM credit_applications
  UNION ALL SELECT 10, 'late_payments_2y', 'int', CAST(count(*) FILTER (WHERE late_payments_2y IS NULL) AS BIGINT) FROM credit_applications
  UNION ALL SELECT 11, 'loan_amount', 'double', CAST(count(*) FILTER (WHERE loan_amount IS NULL OR isnan(loan_amount)) AS BIGINT) FROM credit_applications
  UNION ALL SELECT 12, 'note', 'string', CAST(count(*) FILTER (WHERE note IS NULL) AS BIGINT) FROM credit_applications
  UNION ALL SELECT 13, 'defaulted', 'int', CAST(count(*) FILTER (WHERE defaulted IS NULL) AS BIGINT) FROM credit_applications
)
