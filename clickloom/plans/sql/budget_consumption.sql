SELECT campaign_id, sum(ad_cost)::DOUBLE AS total_spending, campaigns.budget::DOUBLE AS budget
FROM ${recent_events}
JOIN campaigns USING (campaign_id)
GROUP BY campaign_id, campaigns.budget
HAVING sum(ad_cost) * 5 > campaigns.budget * 4
