WITH lined_up AS (
    SELECT campaign_id, row_id, received_at,
           struct_pack(advertiser_name, campaign_name, campaign_start_date, campaign_end_date, ad_slot_size, budget,
                       remaining_budget, target_age_min, target_age_max, target_interest, target_location) AS content
    FROM (SELECT * FROM campaigns UNION ALL BY NAME SELECT * FROM ${sound_campaigns})
), changes AS (
    SELECT *
    FROM lined_up
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY campaign_id ORDER BY row_id NULLS FIRST)
), versions AS (
    SELECT campaign_id, (row_number() OVER in_order)::INTEGER AS version_no,
           received_at AS valid_from, lead(received_at) OVER in_order AS valid_to, content.*
    FROM changes
    WINDOW in_order AS (PARTITION BY campaign_id ORDER BY row_id NULLS FIRST)
)
SELECT * REPLACE (budget::DOUBLE AS budget, remaining_budget::DOUBLE AS remaining_budget) FROM versions
