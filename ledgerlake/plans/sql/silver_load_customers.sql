-- First incremental load of rep_customers into an empty silver table: every live row with an update time.
SELECT customer_id, first_name, last_name, email, phone_number, address, state, creation_date, _updated_at AS updated_at, customer_id AS ref_pk
FROM rep_customers
WHERE _deleted = false AND _updated_at > TIMESTAMPTZ '1900-01-01 00:00:00+00'
