SELECT user_location,
       (row_number() OVER (PARTITION BY user_location ORDER BY sum(ad_cost) DESC, advertiser_name))::INTEGER
           AS spend_rank,
       advertiser_name, sum(ad_cost)::DOUBLE AS total_spending, count(*) AS total_impressions,
       sum(ad_cost) / nullif(sum(sum(ad_cost)) OVER (PARTITION BY user_location), 0) AS location_share
FROM ${recent_events}
JOIN campaigns USING (campaign_id)
JOIN users USING (user_id)
GROUP BY user_location, advertiser_name
QUALIFY spend_rank <= 5
