WITH added AS (
    SELECT * FROM ${sound_ad_events} ANTI JOIN ad_events USING (event_id)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY event_id)
)
SELECT event_ts::DATE AS event_date, campaign_id,
       count(*) AS total_impressions, count(*) FILTER (was_clicked) AS total_clicks,
       sum(ad_cost)::DOUBLE AS total_spending, sum(ad_revenue)::DOUBLE AS total_revenue,
       count(row_id) AS added_impressions
FROM (SELECT * FROM ad_events UNION ALL BY NAME SELECT * FROM added)
WHERE campaign_id IS NOT NULL
GROUP BY ALL
