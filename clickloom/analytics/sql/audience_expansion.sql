WITH RECURSIVE links AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS user_links,
           count(*) OVER (PARTITION BY campaign_id) AS campaign_links
    FROM (SELECT DISTINCT user_id, campaign_id FROM ${identified_events} WHERE was_clicked)
), starts AS MATERIALIZED (
    SELECT user_id,
           max(CASE WHEN campaign_id = (SELECT first(campaign_id ORDER BY campaign_links DESC, campaign_id) FROM links)
                    THEN 1 / campaign_links ELSE 0 END) AS start_value
    FROM links
    GROUP BY user_id
), scores AS (
    SELECT 0 AS pass, user_id, start_value, start_value AS score FROM starts
    UNION ALL
    SELECT pass + 1, user_id, start_value, 0.85 * sum(gathered / campaign_links) + 0.15 * start_value
    FROM (
        SELECT pass, campaign_id, sum(score / user_links) AS gathered
        FROM scores JOIN links USING (user_id)
        WHERE pass < 10
        GROUP BY pass, campaign_id
    )
    JOIN links USING (campaign_id)
    JOIN starts USING (user_id)
    GROUP BY pass, user_id, start_value
)
SELECT user_id, start_value > 0 AS is_starting, score FROM scores WHERE pass = 10
