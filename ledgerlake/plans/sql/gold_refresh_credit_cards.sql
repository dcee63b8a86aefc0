-- Gold credit_cards after a first silver load and a full refresh: business columns, nothing deduplicated.
SELECT card_id, customer_id, card_type, credit_limit, current_balance
FROM rep_credit_cards
WHERE _deleted = false AND _updated_at IS NOT NULL
