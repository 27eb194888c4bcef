WITH spent AS (
    SELECT * FROM ad_events JOIN campaigns USING (campaign_id)
), anchors AS (
    SELECT DISTINCT event_ts::DATE AS report_date, event_ts::DATE + TIME '23:47:12' AS anchor FROM spent
)
SELECT report_date,
       (row_number() OVER (PARTITION BY report_date ORDER BY sum(ad_cost) DESC, advertiser_name))::INTEGER
           AS spend_rank,
       advertiser_name, sum(ad_cost)::DOUBLE AS total_spending
FROM anchors
JOIN spent ON event_ts BETWEEN anchor - INTERVAL 1 MONTH AND anchor
GROUP BY report_date, advertiser_name
QUALIFY spend_rank <= 5
