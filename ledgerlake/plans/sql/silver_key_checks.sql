-- Unique and not-null tests on the key of every silver table after its first load.
WITH r AS (
SELECT 's_customers' AS table_name, 'not_null' AS check_name, 'customer_id' AS column_name,
       (SELECT count(*) FROM (SELECT * FROM rep_customers WHERE _deleted = false AND _updated_at IS NOT NULL) WHERE customer_id IS NULL) AS failures
UNION ALL
SELECT 's_customers', 'unique', 'customer_id',
       (SELECT count(*) FROM (SELECT customer_id FROM (SELECT * FROM rep_customers WHERE _deleted = false AND _updated_at IS NOT NULL) WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1))
UNION ALL
SELECT 's_accounts' AS table_name, 'not_null' AS check_name, 'account_id' AS column_name,
       (SELECT count(*) FROM (SELECT * FROM rep_accounts WHERE _deleted = false AND _updated_at IS NOT NULL) WHERE account_id IS NULL) AS failures
UNION ALL
SELECT 's_accounts', 'unique', 'account_id',
       (SELECT count(*) FROM (SELECT account_id FROM (SELECT * FROM rep_accounts WHERE _deleted = false AND _updated_at IS NOT NULL) WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1))
UNION ALL
SELECT 's_transactions' AS table_name, 'not_null' AS check_name, 'transaction_id' AS column_name,
       (SELECT count(*) FROM (SELECT * FROM rep_transactions WHERE _deleted = false AND _updated_at IS NOT NULL) WHERE transaction_id IS NULL) AS failures
UNION ALL
SELECT 's_transactions', 'unique', 'transaction_id',
       (SELECT count(*) FROM (SELECT transaction_id FROM (SELECT * FROM rep_transactions WHERE _deleted = false AND _updated_at IS NOT NULL) WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1))
UNION ALL
SELECT 's_loans' AS table_name, 'not_null' AS check_name, 'loan_id' AS column_name,
       (SELECT count(*) FROM (SELECT * FROM rep_loans WHERE _deleted = false AND _updated_at IS NOT NULL) WHERE loan_id IS NULL) AS failures
UNION ALL
SELECT 's_loans', 'unique', 'loan_id',
       (SELECT count(*) FROM (SELECT loan_id FROM (SELECT * FROM rep_loans WHERE _deleted = false AND _updated_at IS NOT NULL) WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING count(*) > 1))
UNION ALL
SELECT 's_credit_cards' AS table_name, 'not_null' AS check_name, 'card_id' AS column_name,
       (SELECT count(*) FROM (SELECT * FROM rep_credit_cards WHERE _deleted = false AND _updated_at IS NOT NULL) WHERE card_id IS NULL) AS failures
UNION ALL
SELECT 's_credit_cards', 'unique', 'card_id',
       (SELECT count(*) FROM (SELECT card_id FROM (SELECT * FROM rep_credit_cards WHERE _deleted = false AND _updated_at IS NOT NULL) WHERE card_id IS NOT NULL GROUP BY card_id HAVING count(*) > 1))
UNION ALL
SELECT 's_customer_interactions' AS table_name, 'not_null' AS check_name, 'interaction_id' AS column_name,
       (SELECT count(*) FROM (SELECT * FROM rep_customer_interactions WHERE _deleted = false AND _updated_at IS NOT NULL) WHERE interaction_id IS NULL) AS failures
UNION ALL
SELECT 's_customer_interactions', 'unique', 'interaction_id',
       (SELECT count(*) FROM (SELECT interaction_id FROM (SELECT * FROM rep_customer_interactions WHERE _deleted = false AND _updated_at IS NOT NULL) WHERE interaction_id IS NOT NULL GROUP BY interaction_id HAVING count(*) > 1))
)
SELECT table_name, check_name, column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM r
