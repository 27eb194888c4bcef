WITH grouped AS (
    SELECT device, ad_slot_size, count(*) AS timed_clicks,
           list_sort(list((epoch_us(click_ts) - epoch_us(event_ts)) / 1e6)) AS delays
    FROM ad_events
    JOIN campaigns USING (campaign_id)
    WHERE was_clicked AND click_ts >= event_ts
    GROUP BY ALL
)
SELECT device, ad_slot_size, timed_clicks,
       delays[(50 * timed_clicks + 99) // 100] AS p50_seconds,
       delays[(90 * timed_clicks + 99) // 100] AS p90_seconds,
       delays[(99 * timed_clicks + 99) // 100] AS p99_seconds,
       delays[-1] AS max_seconds
FROM grouped
