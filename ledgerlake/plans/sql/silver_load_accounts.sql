-- First incremental load of rep_accounts into an empty silver table: every live row with an update time.
SELECT account_id, customer_id, account_type, balance, open_date, _updated_at AS updated_at, account_id AS ref_pk
FROM rep_accounts
WHERE _deleted = false AND _updated_at > TIMESTAMPTZ '1900-01-01 00:00:00+00'
