-- Transaction statistics per distinct gold account id, as of 2024-07-01.
WITH accounts AS (SELECT * FROM rep_accounts WHERE _deleted = false AND _updated_at IS NOT NULL),
transactions AS (SELECT * FROM rep_transactions WHERE _deleted = false AND _updated_at IS NOT NULL),
ids AS (SELECT DISTINCT account_id FROM accounts WHERE account_id IS NOT NULL),
tx_stats AS (SELECT account_id, count(DISTINCT transaction_id) AS total_transactions, sum(amount) AS total_transaction_amount,
              avg(amount) AS avg_transaction_amount, min(amount) AS min_transaction_amount,
              max(amount) AS max_transaction_amount, stddev_samp(amount) AS transaction_amount_stddev,
              count(*) FILTER (WHERE amount > 0) AS credit_transactions,
              count(*) FILTER (WHERE amount < 0) AS debit_transactions,
              sum(CASE WHEN amount > 0 THEN amount ELSE 0 END) AS total_credits,
              sum(CASE WHEN amount < 0 THEN abs(amount) ELSE 0 END) AS total_debits,
              min(transaction_date) AS first_transaction_date, max(transaction_date) AS last_transaction_date
       FROM transactions GROUP BY account_id),
recent AS (SELECT account_id, count(DISTINCT transaction_id) AS n30, sum(amount) AS a30
       FROM transactions WHERE transaction_date >= TIMESTAMP '2024-06-01 00:00:00' GROUP BY account_id)
SELECT i.account_id,
       coalesce(tx_stats.total_transactions, 0) AS total_transactions,
       coalesce(tx_stats.total_transaction_amount, 0) AS total_transaction_amount,
       tx_stats.avg_transaction_amount, tx_stats.min_transaction_amount, tx_stats.max_transaction_amount, tx_stats.transaction_amount_stddev,
       coalesce(tx_stats.credit_transactions, 0) AS credit_transactions,
       coalesce(tx_stats.debit_transactions, 0) AS debit_transactions,
       coalesce(tx_stats.total_credits, 0) AS total_credits,
       coalesce(tx_stats.total_debits, 0) AS total_debits,
       coalesce(tx_stats.total_credits, 0) - coalesce(tx_stats.total_debits, 0) AS net_flow,
       tx_stats.first_transaction_date, tx_stats.last_transaction_date,
       coalesce(recent.n30, 0) AS transactions_last_30_days,
       coalesce(recent.a30, 0) AS amount_last_30_days
FROM ids i
LEFT JOIN tx_stats ON i.account_id = tx_stats.account_id
LEFT JOIN recent ON i.account_id = recent.account_id
