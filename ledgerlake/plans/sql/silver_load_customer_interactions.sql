-- First incremental load of rep_customer_interactions into an empty silver table: every live row with an update time.
SELECT interaction_id, customer_id, interaction_date, channel, notes, _updated_at AS updated_at, interaction_id AS ref_pk
FROM rep_customer_interactions
WHERE _deleted = false AND _updated_at > TIMESTAMPTZ '1900-01-01 00:00:00+00'
