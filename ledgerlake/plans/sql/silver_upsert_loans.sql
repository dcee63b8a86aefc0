-- Current state of rep_loans: the newest version of every non-NULL key, absent when it is a tombstone.
SELECT loan_id, customer_id, loan_amount, interest_rate, status, start_date, _updated_at AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY _updated_at DESC, _deleted DESC, customer_id DESC NULLS LAST, loan_amount DESC NULLS LAST, interest_rate DESC NULLS LAST, status DESC NULLS LAST, start_date DESC NULLS LAST) AS rn
      FROM rep_loans WHERE loan_id IS NOT NULL AND _updated_at IS NOT NULL AND _deleted IS NOT NULL)
WHERE rn = 1 AND NOT _deleted
