SELECT advertiser_name, date_trunc('month', event_ts)::DATE AS month_start,
       count(DISTINCT campaign_id) AS active_campaigns,
       sum(ad_cost)::DOUBLE AS total_spending, sum(ad_revenue)::DOUBLE AS total_revenue,
       sum(ad_revenue) / nullif(sum(ad_cost), 0) AS return_on_spend,
       sum(ad_cost) / nullif(sum(sum(ad_cost)) OVER (PARTITION BY month_start), 0) AS spend_share,
       rank() OVER (PARTITION BY month_start ORDER BY sum(ad_cost) DESC) AS spend_rank
FROM ad_events
JOIN campaigns USING (campaign_id)
GROUP BY advertiser_name, month_start
