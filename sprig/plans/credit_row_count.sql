-- Rows of the loan application table, repeats included.
SELECT CAST(count(*) AS BIGINT) AS n FROM credit_applications
