SELECT user_id, age, gender, user_location, count(interest) AS interest_count,
       string_agg(interest, ',' ORDER BY interest) AS interests
FROM users
LEFT JOIN user_interests USING (user_id)
GROUP BY ALL
