-- First incremental load of rep_transactions into an empty silver table: every live row with an update time.
SELECT transaction_id, account_id, transaction_date, amount, description, _updated_at AS updated_at, transaction_id AS ref_pk
FROM rep_transactions
WHERE _deleted = false AND _updated_at > TIMESTAMPTZ '1900-01-01 00:00:00+00'
