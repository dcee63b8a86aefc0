-- Silver accounts rows breaking a not-null test, once per broken test.
WITH s AS (SELECT account_id, customer_id, account_type, balance, open_date, _updated_at AS updated_at, account_id AS ref_pk
           FROM rep_accounts WHERE _deleted = false AND _updated_at IS NOT NULL)
SELECT 'account_id' AS failed_column, * FROM s WHERE account_id IS NULL
UNION ALL SELECT 'customer_id', * FROM s WHERE customer_id IS NULL
UNION ALL SELECT 'open_date', * FROM s WHERE open_date IS NULL
