SELECT ad_events.*
       REPLACE (bid_amount::DOUBLE AS bid_amount, ad_cost::DOUBLE AS ad_cost, ad_revenue::DOUBLE AS ad_revenue),
       advertiser_name, campaign_start_date, user_location,
       (SELECT count(*) FROM user_interests WHERE user_interests.user_id = ad_events.user_id) AS interest_count
FROM ad_events
LEFT JOIN campaigns USING (campaign_id)
LEFT JOIN users USING (user_id)
