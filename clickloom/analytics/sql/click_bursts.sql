WITH bursts AS (
    SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY event_ts RANGE INTERVAL 10 MINUTES PRECEDING) AS burst
    FROM ad_events
    WHERE was_clicked AND user_id IS NOT NULL
)
SELECT user_id, max(burst) AS peak_clicks, first(event_ts ORDER BY burst DESC, event_ts) AS peak_at,
       count(*) FILTER (burst >= 5) AS flagged_clicks,
       (sum(ad_cost) FILTER (burst >= 5))::DOUBLE AS flagged_spending,
       count(*) AS total_clicks
FROM bursts
GROUP BY user_id
HAVING peak_clicks >= 5
