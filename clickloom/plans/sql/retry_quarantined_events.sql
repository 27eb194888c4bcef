WITH candidates AS (
    SELECT * FROM ${sound_ad_events} ANTI JOIN ad_events USING (event_id)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY event_id)
), quarantined AS (
    SELECT *,
           user_id IN (SELECT user_id FROM users UNION SELECT user_id FROM ${sound_users}) AS has_user,
           campaign_id IN (SELECT campaign_id FROM campaigns UNION SELECT campaign_id FROM ${sound_campaigns})
               AS has_campaign
    FROM candidates
    WHERE user_id NOT IN (SELECT user_id FROM users) OR campaign_id NOT IN (SELECT campaign_id FROM campaigns)
)
SELECT event_id, user_id, campaign_id, event_ts, ad_cost::DOUBLE AS ad_cost,
       CASE WHEN has_user AND has_campaign THEN 'recovered'
            WHEN has_campaign THEN 'no_user'
            WHEN has_user THEN 'no_campaign'
            ELSE 'no_user_or_campaign' END AS outcome
FROM quarantined
