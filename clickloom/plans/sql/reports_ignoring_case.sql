WITH recent AS ${recent_events}
(
    SELECT 'advertiser_spending' AS report, min(advertiser_name) AS group_key,
           sum(ad_cost)::DOUBLE AS metric, NULL::DOUBLE AS second_metric
    FROM recent JOIN campaigns USING (campaign_id)
    GROUP BY lower(strip_accents(advertiser_name))
    ORDER BY metric DESC, group_key
    LIMIT 5
)
UNION ALL
SELECT 'cost_efficiency', min(target_location), avg(cpc), avg(cpm)
FROM ${campaign_cpc_cpm} JOIN campaigns USING (campaign_id)
GROUP BY lower(strip_accents(target_location))
UNION ALL
SELECT 'regional_analysis', min(user_location), sum(ad_revenue)::DOUBLE, NULL
FROM recent JOIN users USING (user_id)
GROUP BY lower(strip_accents(user_location))
UNION ALL
SELECT 'device_performance', min(device), round(1e6 * count(*) FILTER (was_clicked) / count(*)) / 1e4, NULL
FROM recent
GROUP BY lower(strip_accents(device))
HAVING bool_or(was_clicked)
