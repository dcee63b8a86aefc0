-- Interactions, customers and noted interactions per normalised channel and month, over current interactions.
WITH ci AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY interaction_id ORDER BY _updated_at DESC,
                 _deleted DESC, customer_id DESC NULLS LAST, interaction_date DESC NULLS LAST, channel DESC NULLS LAST,
                 notes DESC NULLS LAST) AS rn
             FROM rep_customer_interactions
             WHERE interaction_id IS NOT NULL AND _updated_at IS NOT NULL AND _deleted IS NOT NULL)
             WHERE rn = 1 AND NOT _deleted)
SELECT lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS channel_key,
       CAST(date_trunc('month', interaction_date) AS DATE) AS month,
       count(DISTINCT interaction_id) AS interactions,
       count(DISTINCT customer_id) AS customers,
       count(*) FILTER (WHERE regexp_matches(notes, '\S')) AS with_notes
FROM ci GROUP BY 1, 2
