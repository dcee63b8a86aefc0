-- Gold account rows per stored account type and activity status, as of 2024-07-01.
WITH accounts AS (SELECT * FROM rep_accounts WHERE _deleted = false AND _updated_at IS NOT NULL),
transactions AS (SELECT * FROM rep_transactions WHERE _deleted = false AND _updated_at IS NOT NULL),
tx_stats AS (SELECT account_id, max(transaction_date) AS last_date FROM transactions GROUP BY account_id),
recent AS (SELECT account_id, count(DISTINCT transaction_id) AS n30
       FROM transactions WHERE transaction_date >= TIMESTAMP '2024-06-01 00:00:00' GROUP BY account_id),
j AS (SELECT a.account_type, a.account_id, a.balance, tx_stats.last_date, recent.n30,
             date_diff('day', CAST(tx_stats.last_date AS DATE), DATE '2024-07-01') AS idle
      FROM accounts a LEFT JOIN tx_stats ON a.account_id = tx_stats.account_id LEFT JOIN recent ON a.account_id = recent.account_id),
l AS (SELECT account_type, account_id, balance,
             CASE WHEN last_date IS NULL THEN 'Dormant - No Transactions'
                  WHEN idle > 90 THEN 'Inactive - 90+ Days'
                  WHEN idle > 30 THEN 'Low Activity - 30-90 Days'
                  WHEN n30 >= 10 THEN 'Highly Active'
                  WHEN n30 >= 5 THEN 'Active'
                  ELSE 'Moderate Activity' END AS activity_status
      FROM j)
SELECT account_type, activity_status, count(*) AS account_rows, count(DISTINCT account_id) AS accounts,
       sum(balance) AS total_balance
FROM l GROUP BY 1, 2
