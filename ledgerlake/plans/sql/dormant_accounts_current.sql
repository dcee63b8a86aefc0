-- Current funded accounts idle for over 90 days or never used, as of 2024-07-01.
WITH acc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY _updated_at DESC, _deleted DESC,
                 customer_id DESC NULLS LAST, account_type DESC NULLS LAST, balance DESC NULLS LAST,
                 open_date DESC NULLS LAST) AS rn
             FROM rep_accounts WHERE account_id IS NOT NULL AND _updated_at IS NOT NULL AND _deleted IS NOT NULL)
             WHERE rn = 1 AND NOT _deleted),
tx AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY _updated_at DESC, _deleted DESC,
                 account_id DESC NULLS LAST, transaction_date DESC NULLS LAST, amount DESC NULLS LAST,
                 description DESC NULLS LAST) AS rn
             FROM rep_transactions WHERE transaction_id IS NOT NULL AND _updated_at IS NOT NULL AND _deleted IS NOT NULL)
             WHERE rn = 1 AND NOT _deleted),
last AS (SELECT account_id, max(transaction_date) AS last_transaction_date FROM tx GROUP BY account_id),
j AS (SELECT a.account_id, a.customer_id, a.balance, l.last_transaction_date,
             CASE WHEN l.last_transaction_date IS NULL THEN 'Dormant - No Transactions'
                  WHEN date_diff('day', CAST(l.last_transaction_date AS DATE), DATE '2024-07-01') > 90
                  THEN 'Inactive - 90+ Days' END AS activity_status
      FROM acc a LEFT JOIN last l ON a.account_id = l.account_id
      WHERE a.balance > 0)
SELECT * FROM j WHERE activity_status IS NOT NULL
