-- Dry run of the next incremental load of every replica after a first load.
WITH t_customers AS (SELECT _updated_at AS updated_at, customer_id AS ref_pk FROM rep_customers WHERE _deleted = false AND _updated_at IS NOT NULL),
t_accounts AS (SELECT _updated_at AS updated_at, account_id AS ref_pk FROM rep_accounts WHERE _deleted = false AND _updated_at IS NOT NULL),
t_transactions AS (SELECT _updated_at AS updated_at, transaction_id AS ref_pk FROM rep_transactions WHERE _deleted = false AND _updated_at IS NOT NULL),
t_loans AS (SELECT _updated_at AS updated_at, loan_id AS ref_pk FROM rep_loans WHERE _deleted = false AND _updated_at IS NOT NULL),
t_credit_cards AS (SELECT _updated_at AS updated_at, card_id AS ref_pk FROM rep_credit_cards WHERE _deleted = false AND _updated_at IS NOT NULL),
t_customer_interactions AS (SELECT _updated_at AS updated_at, interaction_id AS ref_pk FROM rep_customer_interactions WHERE _deleted = false AND _updated_at IS NOT NULL),
plan AS (
SELECT 'rep_customers' AS table_name,
       (SELECT count(*) FROM t_customers) AS target_rows,
       (SELECT max(updated_at) FROM t_customers) AS mark_before,
       (SELECT count(*) FROM t_customers WHERE ref_pk IN (SELECT customer_id FROM rep_customers WHERE _deleted)) AS rows_deleted,
       (SELECT coalesce(max(updated_at), TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM t_customers
         WHERE ref_pk IS NULL OR ref_pk NOT IN (SELECT customer_id FROM rep_customers WHERE _deleted AND customer_id IS NOT NULL)) AS mark_after,
       NULL AS rows_appended,
       (SELECT count(*) FROM rep_customers WHERE _deleted IS NULL OR _updated_at IS NULL) AS rows_never_loadable
UNION ALL
SELECT 'rep_accounts' AS table_name,
       (SELECT count(*) FROM t_accounts) AS target_rows,
       (SELECT max(updated_at) FROM t_accounts) AS mark_before,
       (SELECT count(*) FROM t_accounts WHERE ref_pk IN (SELECT account_id FROM rep_accounts WHERE _deleted)) AS rows_deleted,
       (SELECT coalesce(max(updated_at), TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM t_accounts
         WHERE ref_pk IS NULL OR ref_pk NOT IN (SELECT account_id FROM rep_accounts WHERE _deleted AND account_id IS NOT NULL)) AS mark_after,
       NULL AS rows_appended,
       (SELECT count(*) FROM rep_accounts WHERE _deleted IS NULL OR _updated_at IS NULL) AS rows_never_loadable
UNION ALL
SELECT 'rep_transactions' AS table_name,
       (SELECT count(*) FROM t_transactions) AS target_rows,
       (SELECT max(updated_at) FROM t_transactions) AS mark_before,
       (SELECT count(*) FROM t_transactions WHERE ref_pk IN (SELECT transaction_id FROM rep_transactions WHERE _deleted)) AS rows_deleted,
       (SELECT coalesce(max(updated_at), TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM t_transactions
         WHERE ref_pk IS NULL OR ref_pk NOT IN (SELECT transaction_id FROM rep_transactions WHERE _deleted AND transaction_id IS NOT NULL)) AS mark_after,
       NULL AS rows_appended,
       (SELECT count(*) FROM rep_transactions WHERE _deleted IS NULL OR _updated_at IS NULL) AS rows_never_loadable
UNION ALL
SELECT 'rep_loans' AS table_name,
       (SELECT count(*) FROM t_loans) AS target_rows,
       (SELECT max(updated_at) FROM t_loans) AS mark_before,
       (SELECT count(*) FROM t_loans WHERE ref_pk IN (SELECT loan_id FROM rep_loans WHERE _deleted)) AS rows_deleted,
       (SELECT coalesce(max(updated_at), TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM t_loans
         WHERE ref_pk IS NULL OR ref_pk NOT IN (SELECT loan_id FROM rep_loans WHERE _deleted AND loan_id IS NOT NULL)) AS mark_after,
       NULL AS rows_appended,
       (SELECT count(*) FROM rep_loans WHERE _deleted IS NULL OR _updated_at IS NULL) AS rows_never_loadable
UNION ALL
SELECT 'rep_credit_cards' AS table_name,
       (SELECT count(*) FROM t_credit_cards) AS target_rows,
       (SELECT max(updated_at) FROM t_credit_cards) AS mark_before,
       (SELECT count(*) FROM t_credit_cards WHERE ref_pk IN (SELECT card_id FROM rep_credit_cards WHERE _deleted)) AS rows_deleted,
       (SELECT coalesce(max(updated_at), TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM t_credit_cards
         WHERE ref_pk IS NULL OR ref_pk NOT IN (SELECT card_id FROM rep_credit_cards WHERE _deleted AND card_id IS NOT NULL)) AS mark_after,
       NULL AS rows_appended,
       (SELECT count(*) FROM rep_credit_cards WHERE _deleted IS NULL OR _updated_at IS NULL) AS rows_never_loadable
UNION ALL
SELECT 'rep_customer_interactions' AS table_name,
       (SELECT count(*) FROM t_customer_interactions) AS target_rows,
       (SELECT max(updated_at) FROM t_customer_interactions) AS mark_before,
       (SELECT count(*) FROM t_customer_interactions WHERE ref_pk IN (SELECT interaction_id FROM rep_customer_interactions WHERE _deleted)) AS rows_deleted,
       (SELECT coalesce(max(updated_at), TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM t_customer_interactions
         WHERE ref_pk IS NULL OR ref_pk NOT IN (SELECT interaction_id FROM rep_customer_interactions WHERE _deleted AND interaction_id IS NOT NULL)) AS mark_after,
       NULL AS rows_appended,
       (SELECT count(*) FROM rep_customer_interactions WHERE _deleted IS NULL OR _updated_at IS NULL) AS rows_never_loadable
)
SELECT p.table_name, p.target_rows, p.mark_before, p.rows_deleted, p.mark_after,
       (SELECT count(*) FROM (SELECT 'rep_customers' AS tn, _updated_at, _deleted FROM rep_customers UNION ALL SELECT 'rep_accounts' AS tn, _updated_at, _deleted FROM rep_accounts UNION ALL SELECT 'rep_transactions' AS tn, _updated_at, _deleted FROM rep_transactions UNION ALL SELECT 'rep_loans' AS tn, _updated_at, _deleted FROM rep_loans UNION ALL SELECT 'rep_credit_cards' AS tn, _updated_at, _deleted FROM rep_credit_cards UNION ALL SELECT 'rep_customer_interactions' AS tn, _updated_at, _deleted FROM rep_customer_interactions) r
         WHERE r.tn = p.table_name AND r._deleted = false AND r._updated_at > p.mark_after) AS rows_appended,
       p.rows_never_loadable
FROM plan p
