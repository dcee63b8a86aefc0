-- Freshness of every replica: last change, last arrival and late arrivals.
SELECT 'rep_customers' AS table_name, count(*) AS row_count, max(_updated_at) AS last_change,
       max(_inserted_at) AS last_arrival,
       count(*) FILTER (WHERE epoch_us(_inserted_at) - epoch_us(_updated_at) > 3600000000) AS arrived_over_1h_late,
       count(*) FILTER (WHERE epoch_us(_inserted_at) - epoch_us(_updated_at) > 86400000000) AS arrived_over_1d_late,
       max((epoch_us(_inserted_at) - epoch_us(_updated_at)) / 3600000000.0) AS max_delay_hours
FROM rep_customers
UNION ALL
SELECT 'rep_accounts' AS table_name, count(*) AS row_count, max(_updated_at) AS last_change,
       max(_inserted_at) AS last_arrival,
       count(*) FILTER (WHERE epoch_us(_inserted_at) - epoch_us(_updated_at) > 3600000000) AS arrived_over_1h_late,
       count(*) FILTER (WHERE epoch_us(_inserted_at) - epoch_us(_updated_at) > 86400000000) AS arrived_over_1d_late,
       max((epoch_us(_inserted_at) - epoch_us(_updated_at)) / 3600000000.0) AS max_delay_hours
FROM rep_accounts
UNION ALL
SELECT 'rep_transactions' AS table_name, count(*) AS row_count, max(_updated_at) AS last_change,
       max(_inserted_at) AS last_arrival,
       count(*) FILTER (WHERE epoch_us(_inserted_at) - epoch_us(_updated_at) > 3600000000) AS arrived_over_1h_late,
       count(*) FILTER (WHERE epoch_us(_inserted_at) - epoch_us(_updated_at) > 86400000000) AS arrived_over_1d_late,
       max((epoch_us(_inserted_at) - epoch_us(_updated_at)) / 3600000000.0) AS max_delay_hours
FROM rep_transactions
UNION ALL
SELECT 'rep_loans' AS table_name, count(*) AS row_count, max(_updated_at) AS last_change,
       max(_inserted_at) AS last_arrival,
       count(*) FILTER (WHERE epoch_us(_inserted_at) - epoch_us(_updated_at) > 3600000000) AS arrived_over_1h_late,
       count(*) FILTER (WHERE epoch_us(_inserted_at) - epoch_us(_updated_at) > 86400000000) AS arrived_over_1d_late,
       max((epoch_us(_inserted_at) - epoch_us(_updated_at)) / 3600000000.0) AS max_delay_hours
FROM rep_loans
UNION ALL
SELECT 'rep_credit_cards' AS table_name, count(*) AS row_count, max(_updated_at) AS last_change,
       max(_inserted_at) AS last_arrival,
       count(*) FILTER (WHERE epoch_us(_inserted_at) - epoch_us(_updated_at) > 3600000000) AS arrived_over_1h_late,
       count(*) FILTER (WHERE epoch_us(_inserted_at) - epoch_us(_updated_at) > 86400000000) AS arrived_over_1d_late,
       max((epoch_us(_inserted_at) - epoch_us(_updated_at)) / 3600000000.0) AS max_delay_hours
FROM rep_credit_cards
UNION ALL
SELECT 'rep_customer_interactions' AS table_name, count(*) AS row_count, max(_updated_at) AS last_change,
       max(_inserted_at) AS last_arrival,
       count(*) FILTER (WHERE epoch_us(_inserted_at) - epoch_us(_updated_at) > 3600000000) AS arrived_over_1h_late,
       count(*) FILTER (WHERE epoch_us(_inserted_at) - epoch_us(_updated_at) > 86400000000) AS arrived_over_1d_late,
       max((epoch_us(_inserted_at) - epoch_us(_updated_at)) / 3600000000.0) AS max_delay_hours
FROM rep_customer_interactions
