WITH new_campaigns AS (
    SELECT DISTINCT campaign_id FROM ${sound_campaigns} ANTI JOIN campaigns USING (campaign_id)
), new_users AS (
    SELECT * FROM ${sound_users} ANTI JOIN users USING (user_id)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY user_id)
), offered_items AS (
    SELECT user_id, unnest(items) AS interest FROM new_users
), new_items AS (
    SELECT * FROM offered_items WHERE length(interest) <= 20 EXCEPT SELECT * FROM user_interests
), new_events AS (
    SELECT *
    FROM (
        SELECT * FROM ${sound_ad_events} ANTI JOIN ad_events USING (event_id)
        QUALIFY row_id = min(row_id) OVER (PARTITION BY event_id)
    )
    WHERE user_id IN (SELECT user_id FROM users UNION SELECT user_id FROM new_users)
      AND campaign_id IN (SELECT campaign_id FROM campaigns UNION SELECT campaign_id FROM new_campaigns)
), counts (table_name, rows_before, rows_appended, rows_offered) AS (
    SELECT 'campaigns', (SELECT count(*) FROM campaigns),
           (SELECT count(*) FROM new_campaigns), (SELECT count(*) FROM raw_campaigns)
    UNION ALL
    SELECT 'users', (SELECT count(*) FROM users), (SELECT count(*) FROM new_users), (SELECT count(*) FROM raw_users)
    UNION ALL
    SELECT 'user_interests', (SELECT count(*) FROM user_interests),
           (SELECT count(*) FROM new_items), (SELECT count(*) FROM offered_items)
    UNION ALL
    SELECT 'ad_events', (SELECT count(*) FROM ad_events),
           (SELECT count(*) FROM new_events), (SELECT count(*) FROM raw_ad_events)
)
SELECT table_name, rows_before, rows_appended,
       rows_offered - rows_appended AS rows_rejected, rows_before + rows_appended AS rows_after
FROM counts
