-- Per-account totals of gold transaction rows (live, with an update time), as a stream reaches once every row is processed.
SELECT account_id, count(*) AS transaction_rows, count(DISTINCT transaction_id) AS transactions,
       coalesce(sum(amount), 0) AS total_amount, max(transaction_date) AS last_transaction_date
FROM rep_transactions
WHERE _deleted = false AND _updated_at IS NOT NULL AND account_id IS NOT NULL
GROUP BY account_id
