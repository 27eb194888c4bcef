WITH touches AS (
    SELECT campaign_id, touch.device, click.ad_revenue,
           touch.event_id = click.event_id AS is_last,
           row_number() OVER (PARTITION BY click.event_id ORDER BY touch.event_ts, touch.event_id) = 1 AS is_first,
           count(*) OVER (PARTITION BY click.event_id) AS touch_count
    FROM ad_events AS click
    JOIN ad_events AS touch USING (user_id, campaign_id)
    WHERE click.was_clicked AND touch.event_ts BETWEEN click.event_ts - INTERVAL 7 DAYS AND click.event_ts
)
SELECT campaign_id, device,
       coalesce(sum(ad_revenue) FILTER (is_last), 0)::DOUBLE AS last_touch_revenue,
       coalesce(sum(ad_revenue) FILTER (is_first), 0)::DOUBLE AS first_touch_revenue,
       sum(ad_revenue::DOUBLE / touch_count) AS linear_revenue
FROM touches
GROUP BY campaign_id, device
