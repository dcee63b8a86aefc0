-- Gold customer_interactions after a first silver load and a full refresh: business columns, nothing deduplicated.
SELECT interaction_id, customer_id, interaction_date, channel, notes
FROM rep_customer_interactions
WHERE _deleted = false AND _updated_at IS NOT NULL
