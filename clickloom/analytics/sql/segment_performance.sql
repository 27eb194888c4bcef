SELECT coalesce(interest, '') AS interest, gender, (floor(age / 10) * 10)::INTEGER AS age_band,
       count(DISTINCT user_id) AS reached_users,
       count(*) AS total_impressions, count(*) FILTER (was_clicked) AS total_clicks,
       sum(ad_revenue)::DOUBLE AS total_revenue, 100 * avg(was_clicked::INTEGER) AS click_through_rate
FROM ${recent_events}
JOIN users USING (user_id)
LEFT JOIN ${matchable_interests} USING (user_id)
GROUP BY ALL
