WITH eligible AS (
    SELECT campaign_id, user_id
    FROM users
    JOIN ${matchable_interests} USING (user_id)
    JOIN campaigns ON interest = lower(trim(target_interest, ' '))
                  AND lower(trim(user_location, ' ')) = lower(trim(target_location, ' '))
    WHERE age BETWEEN target_age_min AND target_age_max AND trim(user_location, ' ') <> ''
)
SELECT campaign_id, count(eligible.user_id) AS eligible_users, count(reached) AS reached_users,
       reached_users / nullif(eligible_users, 0) AS coverage
FROM campaigns
LEFT JOIN eligible USING (campaign_id)
LEFT JOIN (SELECT DISTINCT campaign_id, user_id, true AS reached FROM ad_events) USING (campaign_id, user_id)
GROUP BY campaign_id
