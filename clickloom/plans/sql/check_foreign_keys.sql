WITH feed AS ${sound_ad_events}, referred AS (
    SELECT 'user_interests' AS table_name, 'user_id' AS column_name, user_id AS missing_id FROM user_interests
    UNION ALL SELECT 'ad_events', 'user_id', user_id FROM ad_events
    UNION ALL SELECT 'ad_events', 'campaign_id', campaign_id FROM ad_events
    UNION ALL SELECT 'raw_ad_events', 'user_id', user_id FROM feed
    UNION ALL SELECT 'raw_ad_events', 'campaign_id', campaign_id FROM feed
), known AS (
    SELECT 'user_id' AS column_name, user_id AS missing_id FROM users
    UNION ALL SELECT 'user_id', user_id FROM ${sound_users}
    UNION ALL SELECT 'campaign_id', campaign_id FROM campaigns
    UNION ALL SELECT 'campaign_id', campaign_id FROM ${sound_campaigns}
)
SELECT table_name, column_name, missing_id, count(*) AS orphan_rows
FROM referred
ANTI JOIN known USING (column_name, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
