SELECT user_id, age, gender, user_location, interest_count,
       count(event_id) AS total_impressions, count(*) FILTER (was_clicked) AS total_clicks, max(event_ts) AS last_seen,
       coalesce(array_to_string((list(event_id ORDER BY event_ts DESC, event_id) FILTER (was_clicked))[1:5], ','), '')
           AS latest_clicks
FROM ${users_with_interests}
LEFT JOIN ad_events USING (user_id)
GROUP BY user_id, age, gender, user_location, interest_count
