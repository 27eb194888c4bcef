WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, campaign_id ORDER BY event_ts, event_id) AS exposure_no
    FROM ${identified_events}
)
SELECT exposure_no, count(*) AS total_impressions, count(*) FILTER (was_clicked) AS total_clicks,
       100 * avg(was_clicked::INTEGER) AS click_through_rate,
       coalesce(sum(sum(ad_cost)) OVER later, 0)::DOUBLE AS spending_beyond,
       coalesce(sum(count(*) FILTER (was_clicked)) OVER later, 0)::BIGINT AS clicks_beyond
FROM numbered
GROUP BY exposure_no
WINDOW later AS (ORDER BY exposure_no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
