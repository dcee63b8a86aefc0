-- Gold customers after a first silver load and a full refresh: business columns, nothing deduplicated.
SELECT customer_id, first_name, last_name, email, phone_number, address, state, creation_date
FROM rep_customers
WHERE _deleted = false AND _updated_at IS NOT NULL
