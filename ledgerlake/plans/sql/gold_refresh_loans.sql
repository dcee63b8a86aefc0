-- Gold loans after a first silver load and a full refresh: business columns, nothing deduplicated.
SELECT loan_id, customer_id, loan_amount, interest_rate, status, start_date
FROM rep_loans
WHERE _deleted = false AND _updated_at IS NOT NULL
