-- Every row of the campaign feed, typed, with the list of its faults.
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(campaign_id, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(campaign_id AS BIGINT) END AS id,
           CASE WHEN regexp_full_match(COLUMNS('campaign_(start|end)_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(COLUMNS('campaign_(start|end)_date') AS DATE) END AS '\1_day',
           CASE WHEN regexp_full_match(COLUMNS('^(.*budget)$'), ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN TRY_CAST(COLUMNS('^(.*budget)$') AS DECIMAL(18, 4)) END AS '\1_amount',
           string_split(targeting_criteria, ',') AS pieces,
           TRY_CAST(regexp_extract(targeting_criteria, '^Age ([0-9]+)-([0-9]+)', 1) AS INTEGER) AS youngest,
           TRY_CAST(regexp_extract(targeting_criteria, '^Age ([0-9]+)-([0-9]+)', 2) AS INTEGER) AS oldest
    FROM raw_campaigns
), judged AS (
    SELECT *, list_filter([
        ['campaign_id', CASE WHEN coalesce(campaign_id, '') = '' THEN 'missing' WHEN id IS NULL THEN 'malformed' END],
        ['advertiser_name', CASE WHEN advertiser_name IS NULL THEN 'missing'
                                 WHEN length(advertiser_name) > 50 THEN 'too_long' END],
        ['campaign_name', CASE WHEN campaign_name IS NULL THEN 'missing'
                               WHEN length(campaign_name) > 30 THEN 'too_long' END],
        ['campaign_start_date', CASE WHEN coalesce(campaign_start_date, '') = '' THEN 'missing'
                                     WHEN start_day IS NULL THEN 'malformed' END],
        ['campaign_end_date', CASE WHEN coalesce(campaign_end_date, '') = '' THEN 'missing'
                                   WHEN end_day IS NULL THEN 'malformed' END],
        ['targeting_criteria', CASE WHEN coalesce(targeting_criteria, '') = '' THEN 'missing'
                                    WHEN len(pieces) <> 3 OR youngest IS NULL OR oldest IS NULL THEN 'malformed'
                                    WHEN length(pieces[2]) > 15 OR length(pieces[3]) > 50 THEN 'too_long' END],
        ['ad_slot_size', CASE WHEN ad_slot_size IS NULL THEN 'missing'
                              WHEN length(ad_slot_size) > 11 THEN 'too_long' END],
        ['budget', CASE WHEN coalesce(budget, '') = '' THEN 'missing' WHEN budget_amount IS NULL THEN 'malformed' END],
        ['remaining_budget', CASE WHEN coalesce(remaining_budget, '') = '' THEN 'missing'
                                  WHEN remaining_budget_amount IS NULL THEN 'malformed' END]
    ], lambda pair: pair[2] IS NOT NULL) AS faults
    FROM parsed
)
SELECT row_id, received_at, id AS campaign_id, advertiser_name, campaign_name,
       start_day AS campaign_start_date, end_day AS campaign_end_date, ad_slot_size,
       budget_amount AS budget, remaining_budget_amount AS remaining_budget,
       youngest AS target_age_min, oldest AS target_age_max,
       pieces[2] AS target_interest, pieces[3] AS target_location, faults
FROM judged
