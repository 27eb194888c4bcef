WITH daily AS (
    SELECT campaign_id, event_ts::DATE AS event_date,
           count(*) AS shown, count(*) FILTER (was_clicked) AS clicked, sum(ad_cost) AS spent
    FROM ad_events
    WHERE campaign_id IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT campaign_id, unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date
    FROM daily
    GROUP BY campaign_id
)
SELECT campaign_id, event_date, coalesce(shown, 0) AS day_impressions,
       coalesce(sum(shown) OVER seven_days, 0)::BIGINT AS week_impressions,
       coalesce(sum(clicked) OVER seven_days, 0)::BIGINT AS week_clicks,
       coalesce(sum(spent) OVER seven_days, 0)::DOUBLE AS week_spending,
       week_clicks / nullif(week_impressions, 0) * 100 AS week_ctr,
       (sum(spent) OVER (PARTITION BY campaign_id ORDER BY event_date))::DOUBLE AS spending_to_date
FROM calendar
LEFT JOIN daily USING (campaign_id, event_date)
WINDOW seven_days AS (PARTITION BY campaign_id ORDER BY event_date RANGE INTERVAL 6 DAYS PRECEDING)
