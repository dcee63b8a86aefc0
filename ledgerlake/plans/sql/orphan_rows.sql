-- Per child-parent link of the gold tables: rows, NULL references, orphan rows and orphan keys.
WITH customers AS (SELECT * FROM rep_customers WHERE _deleted = false AND _updated_at IS NOT NULL),
accounts AS (SELECT * FROM rep_accounts WHERE _deleted = false AND _updated_at IS NOT NULL),
transactions AS (SELECT * FROM rep_transactions WHERE _deleted = false AND _updated_at IS NOT NULL),
loans AS (SELECT * FROM rep_loans WHERE _deleted = false AND _updated_at IS NOT NULL),
cards AS (SELECT * FROM rep_credit_cards WHERE _deleted = false AND _updated_at IS NOT NULL),
contacts AS (SELECT * FROM rep_customer_interactions WHERE _deleted = false AND _updated_at IS NOT NULL),
links AS (
  SELECT 'accounts' AS child_table, 'customers' AS parent_table, customer_id AS ref,
         customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) AS found FROM accounts
  UNION ALL
  SELECT 'transactions', 'accounts', account_id,
         account_id IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL) FROM transactions
  UNION ALL
  SELECT 'loans', 'customers', customer_id,
         customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) FROM loans
  UNION ALL
  SELECT 'credit_cards', 'customers', customer_id,
         customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) FROM cards
  UNION ALL
  SELECT 'customer_interactions', 'customers', customer_id,
         customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) FROM contacts)
SELECT child_table, parent_table, count(*) AS child_rows,
       count(*) FILTER (WHERE ref IS NULL) AS null_refs,
       count(*) FILTER (WHERE ref IS NOT NULL AND NOT found) AS orphan_rows,
       count(DISTINCT ref) FILTER (WHERE ref IS NOT NULL AND NOT found) AS orphan_keys
FROM links GROUP BY 1, 2
