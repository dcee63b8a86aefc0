-- Account types of silver accounts outside the accepted set, with their row counts.
SELECT account_type, count(*) AS occurrences
FROM rep_accounts
WHERE _deleted = false AND _updated_at IS NOT NULL AND account_type IS NOT NULL
  AND account_type NOT IN ('Nómina', 'Corriente', 'Ahorro')
GROUP BY account_type
