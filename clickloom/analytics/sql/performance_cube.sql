SELECT grouping(device, ad_slot_size, user_location)::INTEGER AS rolled_up, device, ad_slot_size, user_location,
       count(*) AS total_impressions, count(*) FILTER (was_clicked) AS total_clicks,
       sum(ad_cost)::DOUBLE AS total_spending, sum(ad_revenue)::DOUBLE AS total_revenue
FROM ${recent_events}
JOIN campaigns USING (campaign_id)
JOIN users USING (user_id)
GROUP BY CUBE (device, ad_slot_size, user_location)
HAVING count(*) > 0
