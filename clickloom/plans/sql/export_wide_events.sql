SELECT ad_events.*
       REPLACE (bid_amount::DOUBLE AS bid_amount, ad_cost::DOUBLE AS ad_cost, ad_revenue::DOUBLE AS ad_revenue),
       event_ts::DATE AS event_date, advertiser_name, campaign_name, ad_slot_size, target_location,
       age, gender, user_location
FROM ad_events
LEFT JOIN campaigns USING (campaign_id)
LEFT JOIN users USING (user_id)
