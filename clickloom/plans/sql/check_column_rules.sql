SELECT feed, row_id, pair[1] AS column_name, pair[2] AS fault
FROM (
    SELECT 'raw_campaigns' AS feed, row_id, unnest(faults) AS pair FROM ${typed_campaigns}
    UNION ALL SELECT 'raw_users', row_id, unnest(faults) FROM ${typed_users}
    UNION ALL SELECT 'raw_ad_events', row_id, unnest(faults) FROM ${typed_ad_events}
    UNION ALL
    SELECT DISTINCT 'raw_users', row_id, ['interests', 'too_long'] FROM ${interest_items} WHERE length(interest) > 20
)
