-- Current state of rep_customer_interactions: the newest version of every non-NULL key, absent when it is a tombstone.
SELECT interaction_id, customer_id, interaction_date, channel, notes, _updated_at AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY interaction_id ORDER BY _updated_at DESC, _deleted DESC, customer_id DESC NULLS LAST, interaction_date DESC NULLS LAST, channel DESC NULLS LAST, notes DESC NULLS LAST) AS rn
      FROM rep_customer_interactions WHERE interaction_id IS NOT NULL AND _updated_at IS NOT NULL AND _deleted IS NOT NULL)
WHERE rn = 1 AND NOT _deleted
