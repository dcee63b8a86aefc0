-- Rows of every table a first end-to-end run writes, and of the three mart views.
SELECT 's_customers' AS table_name, 'silver' AS layer, count(*) AS row_count FROM rep_customers WHERE _deleted = false AND _updated_at IS NOT NULL
UNION ALL
SELECT 's_accounts' AS table_name, 'silver' AS layer, count(*) AS row_count FROM rep_accounts WHERE _deleted = false AND _updated_at IS NOT NULL
UNION ALL
SELECT 's_transactions' AS table_name, 'silver' AS layer, count(*) AS row_count FROM rep_transactions WHERE _deleted = false AND _updated_at IS NOT NULL
UNION ALL
SELECT 's_loans' AS table_name, 'silver' AS layer, count(*) AS row_count FROM rep_loans WHERE _deleted = false AND _updated_at IS NOT NULL
UNION ALL
SELECT 's_credit_cards' AS table_name, 'silver' AS layer, count(*) AS row_count FROM rep_credit_cards WHERE _deleted = false AND _updated_at IS NOT NULL
UNION ALL
SELECT 's_customer_interactions' AS table_name, 'silver' AS layer, count(*) AS row_count FROM rep_customer_interactions WHERE _deleted = false AND _updated_at IS NOT NULL
UNION ALL
SELECT 'customers', 'gold', count(*) FROM rep_customers WHERE _deleted = false AND _updated_at IS NOT NULL
UNION ALL
SELECT 'accounts', 'gold', count(*) FROM rep_accounts WHERE _deleted = false AND _updated_at IS NOT NULL
UNION ALL
SELECT 'transactions', 'gold', count(*) FROM rep_transactions WHERE _deleted = false AND _updated_at IS NOT NULL
UNION ALL
SELECT 'loans', 'gold', count(*) FROM rep_loans WHERE _deleted = false AND _updated_at IS NOT NULL
UNION ALL
SELECT 'credit_cards', 'gold', count(*) FROM rep_credit_cards WHERE _deleted = false AND _updated_at IS NOT NULL
UNION ALL
SELECT 'customer_interactions', 'gold', count(*) FROM rep_customer_interactions WHERE _deleted = false AND _updated_at IS NOT NULL
UNION ALL
SELECT 'customer_360', 'mart', count(*) FROM rep_customers WHERE _deleted = false AND _updated_at IS NOT NULL
UNION ALL
SELECT 'customer_risk_profile', 'mart', count(*) FROM rep_customers WHERE _deleted = false AND _updated_at IS NOT NULL
UNION ALL
SELECT 'account_performance', 'mart',
       (SELECT coalesce(sum(c.n * CASE WHEN a.account_id IS NULL THEN 1 ELSE v.n END), 0)
        FROM (SELECT * FROM rep_accounts WHERE _deleted = false AND _updated_at IS NOT NULL) a
        JOIN (SELECT customer_id, count(*) AS n FROM rep_customers WHERE _deleted = false AND _updated_at IS NOT NULL
              GROUP BY customer_id) c ON a.customer_id = c.customer_id
        LEFT JOIN (SELECT account_id, count(*) AS n FROM rep_accounts WHERE _deleted = false AND _updated_at IS NOT NULL
                   GROUP BY account_id) v ON a.account_id = v.account_id)
