SELECT user_id, count(*) AS total_clicks
FROM ${recent_events}
WHERE was_clicked
GROUP BY user_id
ORDER BY total_clicks DESC, user_id NULLS LAST
LIMIT 10
