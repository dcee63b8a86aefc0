-- Gold transactions after a first silver load and a full refresh: business columns, nothing deduplicated.
SELECT transaction_id, account_id, transaction_date, amount, description
FROM rep_transactions
WHERE _deleted = false AND _updated_at IS NOT NULL
