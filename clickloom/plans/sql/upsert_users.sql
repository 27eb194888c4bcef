WITH winners AS (
    SELECT * FROM ${sound_users} QUALIFY row_id = max(row_id) OVER (PARTITION BY user_id)
), merged_users AS (
    SELECT user_id, age, gender, user_location, true AS from_feed FROM winners
    UNION ALL SELECT *, false FROM users ANTI JOIN winners USING (user_id)
), merged_interests AS (
    SELECT DISTINCT * FROM (SELECT user_id, unnest(items) AS interest FROM winners) WHERE length(interest) <= 20
    UNION ALL SELECT * FROM user_interests ANTI JOIN winners USING (user_id)
)
SELECT user_id, age, gender, user_location, count(interest) AS interest_count,
       string_agg(interest, ',' ORDER BY interest) AS interests, from_feed
FROM merged_users
LEFT JOIN merged_interests USING (user_id)
GROUP BY ALL
