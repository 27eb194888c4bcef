SELECT * FROM ad_events WHERE user_id IS NOT NULL AND campaign_id IS NOT NULL
