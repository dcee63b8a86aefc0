-- Current state of rep_customers: the newest version of every non-NULL key, absent when it is a tombstone.
SELECT customer_id, first_name, last_name, email, phone_number, address, state, creation_date, _updated_at AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _updated_at DESC, _deleted DESC, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone_number DESC NULLS LAST, address DESC NULLS LAST, state DESC NULLS LAST, creation_date DESC NULLS LAST) AS rn
      FROM rep_customers WHERE customer_id IS NOT NULL AND _updated_at IS NOT NULL AND _deleted IS NOT NULL)
WHERE rn = 1 AND NOT _deleted
