-- Current state of rep_transactions: the newest version of every non-NULL key, absent when it is a tombstone.
SELECT transaction_id, account_id, transaction_date, amount, description, _updated_at AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY _updated_at DESC, _deleted DESC, account_id DESC NULLS LAST, transaction_date DESC NULLS LAST, amount DESC NULLS LAST, description DESC NULLS LAST) AS rn
      FROM rep_transactions WHERE transaction_id IS NOT NULL AND _updated_at IS NOT NULL AND _deleted IS NOT NULL)
WHERE rn = 1 AND NOT _deleted
