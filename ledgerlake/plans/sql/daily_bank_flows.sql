-- Daily bank-wide flows over current transactions.
WITH tx AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY _updated_at DESC,
                 _deleted DESC, account_id DESC NULLS LAST, transaction_date DESC NULLS LAST, amount DESC NULLS LAST,
                 description DESC NULLS LAST) AS rn
             FROM rep_transactions WHERE transaction_id IS NOT NULL AND _updated_at IS NOT NULL AND _deleted IS NOT NULL)
             WHERE rn = 1 AND NOT _deleted)
SELECT CAST(transaction_date AS DATE) AS booking_date, count(DISTINCT transaction_id) AS transactions,
       count(DISTINCT account_id) AS accounts,
       coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS total_credits,
       coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) AS total_debits,
       coalesce(sum(amount) FILTER (WHERE amount > 0), 0) - coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) AS net_flow
FROM tx WHERE transaction_date IS NOT NULL GROUP BY 1
