SELECT DISTINCT user_id, lower(trim(interest, ' ')) AS interest
FROM user_interests
WHERE trim(user_interests.interest, ' ') <> ''
