WITH paused AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS pause
    FROM ad_events
    WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTES)
                  OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS session_no
    FROM paused
)
SELECT user_id, session_no, min(event_ts) AS session_start, max(event_ts) AS session_end,
       count(*) AS total_impressions, count(*) FILTER (was_clicked) AS total_clicks,
       count(DISTINCT campaign_id) AS campaigns_seen, first(device ORDER BY event_ts, event_id) AS first_device,
       sum(ad_revenue)::DOUBLE AS total_revenue
FROM numbered
GROUP BY user_id, session_no
