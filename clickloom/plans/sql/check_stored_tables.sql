WITH stored AS (
    SELECT 'campaigns' AS table_name, campaign_id::VARCHAR AS row_key, to_json(campaigns) AS content FROM campaigns
    UNION ALL SELECT 'users', user_id::VARCHAR, to_json(users) FROM users
    UNION ALL SELECT 'user_interests', user_id || ',' || interest, to_json(user_interests) FROM user_interests
    UNION ALL SELECT 'ad_events', event_id, to_json(ad_events) FROM ad_events
), cells AS (
    SELECT *, content ->> column_name AS cell FROM (SELECT *, unnest(json_keys(content)) AS column_name FROM stored)
), limits (column_name, longest) AS (
    VALUES ('advertiser_name', 50), ('campaign_name', 30), ('ad_slot_size', 11), ('target_interest', 15),
           ('target_location', 50), ('user_location', 30), ('interest', 20), ('device', 20)
)
SELECT table_name, row_key, column_name,
       CASE WHEN cell IS NULL AND column_name <> 'click_ts' THEN 'missing'
            WHEN length(cell) > longest THEN 'too_long'
            WHEN column_name = 'gender' AND cell NOT IN ('Male', 'Female', 'Non-Binary') THEN 'bad_gender' END AS fault
FROM cells
LEFT JOIN limits USING (column_name)
WHERE fault IS NOT NULL
