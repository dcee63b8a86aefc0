-- Account ids held by more than one silver accounts row.
SELECT account_id, count(*) AS occurrences
FROM rep_accounts WHERE _deleted = false AND _updated_at IS NOT NULL AND account_id IS NOT NULL
GROUP BY account_id HAVING count(*) > 1
