-- First incremental load of rep_loans into an empty silver table: every live row with an update time.
SELECT loan_id, customer_id, loan_amount, interest_rate, status, start_date, _updated_at AS updated_at, loan_id AS ref_pk
FROM rep_loans
WHERE _deleted = false AND _updated_at > TIMESTAMPTZ '1900-01-01 00:00:00+00'
