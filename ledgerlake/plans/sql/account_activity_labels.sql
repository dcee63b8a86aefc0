-- Activity, balance and volatility labels of every gold account row, as of 2024-07-01.
WITH accounts AS (SELECT * FROM rep_accounts WHERE _deleted = false AND _updated_at IS NOT NULL),
transactions AS (SELECT * FROM rep_transactions WHERE _deleted = false AND _updated_at IS NOT NULL),
tx_stats AS (SELECT account_id, stddev_samp(amount) AS sd, max(transaction_date) AS last_date
       FROM transactions GROUP BY account_id),
recent AS (SELECT account_id, count(DISTINCT transaction_id) AS n30
       FROM transactions WHERE transaction_date >= TIMESTAMP '2024-06-01 00:00:00' GROUP BY account_id),
j AS (SELECT a.account_id, a.balance, tx_stats.sd, tx_stats.last_date, recent.n30,
             date_diff('day', CAST(tx_stats.last_date AS DATE), DATE '2024-07-01') AS idle
      FROM accounts a LEFT JOIN tx_stats ON a.account_id = tx_stats.account_id LEFT JOIN recent ON a.account_id = recent.account_id)
SELECT account_id, balance AS current_balance, idle AS days_since_last_transaction,
       CASE WHEN last_date IS NULL THEN 'Dormant - No Transactions'
            WHEN idle > 90 THEN 'Inactive - 90+ Days'
            WHEN idle > 30 THEN 'Low Activity - 30-90 Days'
            WHEN n30 >= 10 THEN 'Highly Active'
            WHEN n30 >= 5 THEN 'Active'
            ELSE 'Moderate Activity' END AS activity_status,
       CASE WHEN balance < 0 THEN 'Overdrawn' WHEN balance < 100 THEN 'Low Balance'
            WHEN balance < 1000 THEN 'Medium Balance' WHEN balance < 10000 THEN 'Healthy Balance'
            ELSE 'High Balance' END AS balance_category,
       CASE WHEN sd > 1000 THEN 'High Volatility' WHEN sd > 500 THEN 'Medium Volatility'
            WHEN sd > 0 THEN 'Low Volatility' ELSE 'No Activity' END AS transaction_volatility
FROM j
