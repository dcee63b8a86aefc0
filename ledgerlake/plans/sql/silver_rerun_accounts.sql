-- Two incremental loads of the same accounts replica: the second applies tombstones and re-appends rows newer than the lowered mark.
WITH t1 AS (SELECT account_id, customer_id, account_type, balance, open_date, _updated_at AS updated_at, account_id AS ref_pk
            FROM rep_accounts WHERE _deleted = false AND _updated_at IS NOT NULL),
dead AS (SELECT DISTINCT account_id FROM rep_accounts WHERE _deleted AND account_id IS NOT NULL),
kept AS (SELECT * FROM t1 WHERE ref_pk IS NULL OR ref_pk NOT IN (SELECT account_id FROM dead)),
mark AS (SELECT coalesce(max(updated_at), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS m FROM kept)
SELECT * FROM kept
UNION ALL
SELECT account_id, customer_id, account_type, balance, open_date, _updated_at, account_id
FROM rep_accounts WHERE _deleted = false AND _updated_at > (SELECT m FROM mark)
