WITH running AS (
    SELECT *, sum(ad_cost) OVER (PARTITION BY campaign_id ORDER BY event_ts, event_id) AS spent
    FROM ${recent_events}
    JOIN campaigns USING (campaign_id)
    QUALIFY spent * 5 > budget * 4
)
SELECT campaign_id, event_id, event_ts AS alerted_at, spent::DOUBLE AS spending_at_alert, budget::DOUBLE AS budget
FROM running
QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY event_ts, event_id) = 1
