SELECT campaign_id,
       count(*) AS total_impressions, count(*) FILTER (was_clicked) AS total_clicks,
       sum(ad_cost)::DOUBLE AS total_spending, sum(ad_revenue)::DOUBLE AS total_revenue,
       CASE WHEN total_clicks > 0 THEN round(1e6 * total_clicks / total_impressions) / 1e4 END AS click_through_rate,
       CASE WHEN total_clicks > 0 THEN total_spending / total_clicks END AS cpc,
       CASE WHEN total_clicks > 0 THEN total_spending / total_impressions * 1000 END AS cpm
FROM ${recent_events}
WHERE campaign_id IS NOT NULL
GROUP BY campaign_id
