WITH merged AS (
    SELECT * EXCLUDE (row_id, received_at)
    FROM (SELECT * FROM campaigns UNION ALL BY NAME SELECT * FROM ${sound_campaigns})
    QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY row_id DESC NULLS LAST) = 1
), same AS (
    SELECT * FROM merged INTERSECT SELECT * FROM campaigns
)
SELECT * REPLACE (budget::DOUBLE AS budget, remaining_budget::DOUBLE AS remaining_budget),
       CASE WHEN campaign_id IN (SELECT campaign_id FROM same) THEN 'unchanged'
            WHEN campaign_id IN (SELECT campaign_id FROM campaigns) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM merged
