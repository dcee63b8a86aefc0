-- First incremental load of rep_credit_cards into an empty silver table: every live row with an update time.
SELECT card_id, customer_id, card_type, credit_limit, current_balance, _updated_at AS updated_at, card_id AS ref_pk
FROM rep_credit_cards
WHERE _deleted = false AND _updated_at > TIMESTAMPTZ '1900-01-01 00:00:00+00'
