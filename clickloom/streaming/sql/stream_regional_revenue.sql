SELECT event_ts::DATE AS event_date, user_location,
       count(*) AS total_impressions, sum(ad_revenue)::DOUBLE AS total_revenue
FROM ${recent_events}
JOIN users USING (user_id)
GROUP BY ALL
