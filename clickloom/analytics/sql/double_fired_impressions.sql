WITH marked AS (
    SELECT *, coalesce(event_ts - lag(event_ts) OVER alike <= INTERVAL 2 SECONDS, false) AS is_repeat
    FROM ${identified_events}
    WINDOW alike AS (PARTITION BY user_id, campaign_id, device, bid_amount ORDER BY event_ts, event_id)
)
SELECT event_id,
       last_value(CASE WHEN NOT is_repeat THEN event_id END IGNORE NULLS) OVER (
           PARTITION BY user_id, campaign_id, device, bid_amount ORDER BY event_ts, event_id
       ) AS original_event_id,
       campaign_id, ad_cost::DOUBLE AS ad_cost
FROM marked
QUALIFY is_repeat
