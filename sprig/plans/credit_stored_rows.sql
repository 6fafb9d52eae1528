-- The loan application table as stored.
SELECT * FROM credit_applications
