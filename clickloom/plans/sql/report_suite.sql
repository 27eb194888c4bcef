SELECT 'campaign_performance' AS report, campaign_id::VARCHAR AS group_key,
       click_through_rate AS metric, NULL::DOUBLE AS second_metric
FROM ${campaign_performance}
UNION ALL SELECT 'cost_efficiency', * FROM ${cost_efficiency}
UNION ALL SELECT 'advertiser_spending', *, NULL FROM ${advertiser_spending}
UNION ALL SELECT 'regional_analysis', *, NULL FROM ${regional_analysis}
UNION ALL SELECT 'user_engagement', user_id::VARCHAR, total_clicks, NULL FROM ${user_engagement}
UNION ALL SELECT 'budget_consumption', campaign_id::VARCHAR, total_spending, budget FROM ${budget_consumption}
UNION ALL SELECT 'device_performance', *, NULL FROM ${device_performance}
