WITH merged AS (
    SELECT * EXCLUDE (row_id, received_at)
    FROM (SELECT * FROM ad_events UNION ALL BY NAME SELECT * FROM ${usable_ad_events})
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY row_id DESC NULLS LAST) = 1
), same AS (
    SELECT * FROM merged INTERSECT SELECT * FROM ad_events
)
SELECT * REPLACE (bid_amount::DOUBLE AS bid_amount, ad_cost::DOUBLE AS ad_cost, ad_revenue::DOUBLE AS ad_revenue),
       CASE WHEN event_id IN (SELECT event_id FROM same) THEN 'unchanged'
            WHEN event_id IN (SELECT event_id FROM ad_events) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM merged
