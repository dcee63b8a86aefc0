-- Profile of every raw replica before loading.
SELECT 'rep_customers' AS table_name, count(*) AS row_count, count(DISTINCT customer_id) AS distinct_keys,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE _deleted) AS tombstones,
       count(*) FILTER (WHERE _deleted IS NULL) AS null_flags,
       count(*) FILTER (WHERE _updated_at IS NULL) AS null_update_times,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_id, first_name, last_name, email, phone_number, address, state, creation_date, _inserted_at, _updated_at, _deleted FROM rep_customers)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT customer_id FROM rep_customers WHERE customer_id IS NOT NULL AND _updated_at IS NOT NULL
                              GROUP BY customer_id HAVING count(DISTINCT _updated_at) >= 2)) AS versioned_keys,
       count(*) FILTER (WHERE _updated_at IS NOT NULL AND _updated_at <=
           (SELECT max(r2._updated_at) FROM rep_customers r2 WHERE r2._inserted_at < r._inserted_at)) AS late_rows
FROM rep_customers r
UNION ALL
SELECT 'rep_accounts' AS table_name, count(*) AS row_count, count(DISTINCT account_id) AS distinct_keys,
       count(*) FILTER (WHERE account_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE _deleted) AS tombstones,
       count(*) FILTER (WHERE _deleted IS NULL) AS null_flags,
       count(*) FILTER (WHERE _updated_at IS NULL) AS null_update_times,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT account_id, customer_id, account_type, balance, open_date, _inserted_at, _updated_at, _deleted FROM rep_accounts)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT account_id FROM rep_accounts WHERE account_id IS NOT NULL AND _updated_at IS NOT NULL
                              GROUP BY account_id HAVING count(DISTINCT _updated_at) >= 2)) AS versioned_keys,
       count(*) FILTER (WHERE _updated_at IS NOT NULL AND _updated_at <=
           (SELECT max(r2._updated_at) FROM rep_accounts r2 WHERE r2._inserted_at < r._inserted_at)) AS late_rows
FROM rep_accounts r
UNION ALL
SELECT 'rep_transactions' AS table_name, count(*) AS row_count, count(DISTINCT transaction_id) AS distinct_keys,
       count(*) FILTER (WHERE transaction_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE _deleted) AS tombstones,
       count(*) FILTER (WHERE _deleted IS NULL) AS null_flags,
       count(*) FILTER (WHERE _updated_at IS NULL) AS null_update_times,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT transaction_id, account_id, transaction_date, amount, description, _inserted_at, _updated_at, _deleted FROM rep_transactions)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT transaction_id FROM rep_transactions WHERE transaction_id IS NOT NULL AND _updated_at IS NOT NULL
                              GROUP BY transaction_id HAVING count(DISTINCT _updated_at) >= 2)) AS versioned_keys,
       count(*) FILTER (WHERE _updated_at IS NOT NULL AND _updated_at <=
           (SELECT max(r2._updated_at) FROM rep_transactions r2 WHERE r2._inserted_at < r._inserted_at)) AS late_rows
FROM rep_transactions r
UNION ALL
SELECT 'rep_loans' AS table_name, count(*) AS row_count, count(DISTINCT loan_id) AS distinct_keys,
       count(*) FILTER (WHERE loan_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE _deleted) AS tombstones,
       count(*) FILTER (WHERE _deleted IS NULL) AS null_flags,
       count(*) FILTER (WHERE _updated_at IS NULL) AS null_update_times,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT loan_id, customer_id, loan_amount, interest_rate, status, start_date, _inserted_at, _updated_at, _deleted FROM rep_loans)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT loan_id FROM rep_loans WHERE loan_id IS NOT NULL AND _updated_at IS NOT NULL
                              GROUP BY loan_id HAVING count(DISTINCT _updated_at) >= 2)) AS versioned_keys,
       count(*) FILTER (WHERE _updated_at IS NOT NULL AND _updated_at <=
           (SELECT max(r2._updated_at) FROM rep_loans r2 WHERE r2._inserted_at < r._inserted_at)) AS late_rows
FROM rep_loans r
UNION ALL
SELECT 'rep_credit_cards' AS table_name, count(*) AS row_count, count(DISTINCT card_id) AS distinct_keys,
       count(*) FILTER (WHERE card_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE _deleted) AS tombstones,
       count(*) FILTER (WHERE _deleted IS NULL) AS null_flags,
       count(*) FILTER (WHERE _updated_at IS NULL) AS null_update_times,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT card_id, customer_id, card_type, credit_limit, current_balance, _inserted_at, _updated_at, _deleted FROM rep_credit_cards)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT card_id FROM rep_credit_cards WHERE card_id IS NOT NULL AND _updated_at IS NOT NULL
                              GROUP BY card_id HAVING count(DISTINCT _updated_at) >= 2)) AS versioned_keys,
       count(*) FILTER (WHERE _updated_at IS NOT NULL AND _updated_at <=
           (SELECT max(r2._updated_at) FROM rep_credit_cards r2 WHERE r2._inserted_at < r._inserted_at)) AS late_rows
FROM rep_credit_cards r
UNION ALL
SELECT 'rep_customer_interactions' AS table_name, count(*) AS row_count, count(DISTINCT interaction_id) AS distinct_keys,
       count(*) FILTER (WHERE interaction_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE _deleted) AS tombstones,
       count(*) FILTER (WHERE _deleted IS NULL) AS null_flags,
       count(*) FILTER (WHERE _updated_at IS NULL) AS null_update_times,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT interaction_id, customer_id, interaction_date, channel, notes, _inserted_at, _updated_at, _deleted FROM rep_customer_interactions)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT interaction_id FROM rep_customer_interactions WHERE interaction_id IS NOT NULL AND _updated_at IS NOT NULL
                              GROUP BY interaction_id HAVING count(DISTINCT _updated_at) >= 2)) AS versioned_keys,
       count(*) FILTER (WHERE _updated_at IS NOT NULL AND _updated_at <=
           (SELECT max(r2._updated_at) FROM rep_customer_interactions r2 WHERE r2._inserted_at < r._inserted_at)) AS late_rows
FROM rep_customer_interactions r
