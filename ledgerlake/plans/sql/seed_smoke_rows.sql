-- Rows appended to each of the twelve tables by a smoke load of ten raw rows.
SELECT 's_customers' AS table_name, least(10, (SELECT count(*) FROM rep_customers)) AS rows_written
UNION ALL
SELECT 'customers', least(10, (SELECT count(*) FROM rep_customers))
UNION ALL
SELECT 's_accounts' AS table_name, least(10, (SELECT count(*) FROM rep_accounts)) AS rows_written
UNION ALL
SELECT 'accounts', least(10, (SELECT count(*) FROM rep_accounts))
UNION ALL
SELECT 's_transactions' AS table_name, least(10, (SELECT count(*) FROM rep_transactions)) AS rows_written
UNION ALL
SELECT 'transactions', least(10, (SELECT count(*) FROM rep_transactions))
UNION ALL
SELECT 's_loans' AS table_name, least(10, (SELECT count(*) FROM rep_loans)) AS rows_written
UNION ALL
SELECT 'loans', least(10, (SELECT count(*) FROM rep_loans))
UNION ALL
SELECT 's_credit_cards' AS table_name, least(10, (SELECT count(*) FROM rep_credit_cards)) AS rows_written
UNION ALL
SELECT 'credit_cards', least(10, (SELECT count(*) FROM rep_credit_cards))
UNION ALL
SELECT 's_customer_interactions' AS table_name, least(10, (SELECT count(*) FROM rep_customer_interactions)) AS rows_written
UNION ALL
SELECT 'customer_interactions', least(10, (SELECT count(*) FROM rep_customer_interactions))
