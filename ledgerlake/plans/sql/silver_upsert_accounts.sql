-- Current state of rep_accounts: the newest version of every non-NULL key, absent when it is a tombstone.
SELECT account_id, customer_id, account_type, balance, open_date, _updated_at AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY _updated_at DESC, _deleted DESC, customer_id DESC NULLS LAST, account_type DESC NULLS LAST, balance DESC NULLS LAST, open_date DESC NULLS LAST) AS rn
      FROM rep_accounts WHERE account_id IS NOT NULL AND _updated_at IS NOT NULL AND _deleted IS NOT NULL)
WHERE rn = 1 AND NOT _deleted
