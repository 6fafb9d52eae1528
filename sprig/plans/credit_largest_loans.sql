-- The 20 largest loan amounts, ties broken by application id, then receipt time.
SELECT CAST(row_number() OVER (ORDER BY loan_amount DESC, application_id, received_at) AS INTEGER) AS place,
       application_id, loan_amount, applied_at
FROM credit_applications
ORDER BY loan_amount DESC, application_id, received_at
LIMIT 20
