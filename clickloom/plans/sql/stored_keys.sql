SELECT 'campaigns' AS table_name, campaign_id::VARCHAR AS row_key, NULL AS user_id, campaign_id FROM campaigns
UNION ALL SELECT 'users', user_id::VARCHAR, user_id, NULL FROM users
UNION ALL SELECT 'user_interests', user_id || ',' || interest, user_id, NULL FROM user_interests
UNION ALL SELECT 'ad_events', event_id, user_id, campaign_id FROM ad_events
