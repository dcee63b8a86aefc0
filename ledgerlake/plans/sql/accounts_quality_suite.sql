-- The five declared data tests on silver accounts after its first load.
WITH s AS (SELECT * FROM rep_accounts WHERE _deleted = false AND _updated_at IS NOT NULL),
r AS (
  SELECT 'unique' AS check_name, 'account_id' AS column_name,
         (SELECT count(*) FROM (SELECT account_id FROM s WHERE account_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'not_null', 'account_id', (SELECT count(*) FROM s WHERE account_id IS NULL)
  UNION ALL SELECT 'not_null', 'customer_id', (SELECT count(*) FROM s WHERE customer_id IS NULL)
  UNION ALL SELECT 'accepted_values', 'account_type',
         (SELECT count(DISTINCT account_type) FROM s WHERE account_type NOT IN ('Nómina', 'Corriente', 'Ahorro'))
  UNION ALL SELECT 'not_null', 'open_date', (SELECT count(*) FROM s WHERE open_date IS NULL))
SELECT check_name, column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM r
