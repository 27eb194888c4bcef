SELECT user_id, count(*) AS total_impressions, count(*) FILTER (was_clicked) AS total_clicks,
       min(event_ts) AS first_seen, max(event_ts) AS last_seen,
       first(campaign_id ORDER BY event_ts DESC, event_id DESC) FILTER (was_clicked) AS last_clicked_campaign_id
FROM ad_events
WHERE user_id IS NOT NULL
GROUP BY user_id
