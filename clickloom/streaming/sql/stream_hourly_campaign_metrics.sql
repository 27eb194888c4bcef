WITH impressions AS (
    SELECT event_id, campaign_id, event_ts, bool_or(was_clicked) AS was_clicked, max(ad_cost) AS ad_cost
    FROM ${sound_ad_events}
    WHERE received_at BETWEEN event_ts AND event_ts + INTERVAL 24 HOURS
    GROUP BY event_id, campaign_id, event_ts
)
SELECT campaign_id, date_trunc('hour', event_ts) AS hour_start,
       count(*) AS total_impressions, count(*) FILTER (was_clicked) AS total_clicks,
       sum(ad_cost)::DOUBLE AS total_spending
FROM impressions
GROUP BY ALL
