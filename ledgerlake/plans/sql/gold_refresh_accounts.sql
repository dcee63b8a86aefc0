-- Gold accounts after a first silver load and a full refresh: business columns, nothing deduplicated.
SELECT account_id, customer_id, account_type, balance, open_date
FROM rep_accounts
WHERE _deleted = false AND _updated_at IS NOT NULL
