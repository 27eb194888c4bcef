SELECT target_location, avg(cpc) AS avg_cpc, avg(cpm) AS avg_cpm
FROM ${campaign_cpc_cpm}
JOIN campaigns USING (campaign_id)
GROUP BY target_location
