SELECT table_name, row_key, count(*) FILTER (in_feed) AS feed_rows, count(*) FILTER (NOT in_feed) AS stored_rows
FROM (
    SELECT table_name, row_key, false AS in_feed FROM ${stored_keys}
    UNION ALL SELECT 'campaigns', campaign_id::VARCHAR, true FROM ${typed_campaigns}
    UNION ALL SELECT 'users', user_id::VARCHAR, true FROM ${typed_users}
    UNION ALL SELECT 'user_interests', user_id || ',' || interest, true FROM ${interest_items}
    UNION ALL SELECT 'ad_events', event_id, true FROM ${typed_ad_events}
)
WHERE row_key IS NOT NULL
GROUP BY table_name, row_key
HAVING feed_rows >= 1 AND count(*) >= 2
