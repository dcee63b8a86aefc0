-- Value score, age and daily rates of every gold account row, as of 2024-07-01.
WITH accounts AS (SELECT * FROM rep_accounts WHERE _deleted = false AND _updated_at IS NOT NULL),
transactions AS (SELECT * FROM rep_transactions WHERE _deleted = false AND _updated_at IS NOT NULL),
tx_stats AS (SELECT account_id, count(DISTINCT transaction_id) AS n, sum(amount) AS total,
              sum(CASE WHEN amount > 0 THEN amount ELSE 0 END) AS cr,
              sum(CASE WHEN amount < 0 THEN abs(amount) ELSE 0 END) AS db
       FROM transactions GROUP BY account_id),
recent AS (SELECT account_id, count(DISTINCT transaction_id) AS n30
       FROM transactions WHERE transaction_date >= TIMESTAMP '2024-06-01 00:00:00' GROUP BY account_id),
j AS (SELECT a.account_id, a.balance, date_diff('day', a.open_date, DATE '2024-07-01') AS age,
             coalesce(tx_stats.n, 0) AS n, coalesce(tx_stats.total, 0) AS total, coalesce(tx_stats.cr, 0) AS cr,
             coalesce(tx_stats.db, 0) AS db, coalesce(recent.n30, 0) AS n30
      FROM accounts a LEFT JOIN tx_stats ON a.account_id = tx_stats.account_id LEFT JOIN recent ON a.account_id = recent.account_id)
SELECT account_id, balance AS current_balance, age AS days_since_opening,
       CASE WHEN age > 0 THEN n / age ELSE 0 END AS avg_transactions_per_day,
       CASE WHEN age > 0 THEN total / age ELSE 0 END AS avg_amount_per_day,
       least(100, (CASE WHEN balance > 10000 THEN 30 WHEN balance > 5000 THEN 20 WHEN balance > 1000 THEN 10 ELSE 0 END)
                + (CASE WHEN n30 >= 10 THEN 30 WHEN n30 >= 5 THEN 20 WHEN n30 >= 1 THEN 10 ELSE 0 END)
                + (CASE WHEN age > 365 THEN 20 WHEN age > 180 THEN 15 WHEN age > 90 THEN 10 ELSE 5 END)
                + (CASE WHEN cr > db THEN 20 ELSE 10 END)) AS account_value_score
FROM j
