-- Current state of rep_credit_cards: the newest version of every non-NULL key, absent when it is a tombstone.
SELECT card_id, customer_id, card_type, credit_limit, current_balance, _updated_at AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY _updated_at DESC, _deleted DESC, customer_id DESC NULLS LAST, card_type DESC NULLS LAST, credit_limit DESC NULLS LAST, current_balance DESC NULLS LAST) AS rn
      FROM rep_credit_cards WHERE card_id IS NOT NULL AND _updated_at IS NOT NULL AND _deleted IS NOT NULL)
WHERE rn = 1 AND NOT _deleted
