SELECT user_location, sum(ad_revenue)::DOUBLE AS total_revenue
FROM ${recent_events}
JOIN users USING (user_id)
GROUP BY user_location
