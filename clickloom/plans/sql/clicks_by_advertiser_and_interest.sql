SELECT advertiser_name, interest, count(*) AS total_clicks, count(DISTINCT user_id) AS clicking_users,
       sum(ad_revenue)::DOUBLE AS total_revenue
FROM ${recent_events}
JOIN campaigns USING (campaign_id)
JOIN users USING (user_id)
JOIN user_interests USING (user_id)
WHERE was_clicked AND age BETWEEN 25 AND 34
GROUP BY ALL
