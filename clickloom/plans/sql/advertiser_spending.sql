SELECT advertiser_name, sum(ad_cost)::DOUBLE AS total_spending
FROM ${recent_events}
JOIN campaigns USING (campaign_id)
GROUP BY advertiser_name
ORDER BY total_spending DESC, advertiser_name
LIMIT 5
