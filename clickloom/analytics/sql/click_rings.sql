WITH RECURSIVE clicks AS (
    SELECT DISTINCT user_id, campaign_id, date_trunc('minute', event_ts) AS clicked_in
    FROM ${identified_events}
    WHERE was_clicked
), links AS MATERIALIZED (
    SELECT a.user_id, b.user_id AS other_id
    FROM clicks AS a
    JOIN clicks AS b USING (campaign_id, clicked_in)
    WHERE a.user_id <> b.user_id
    GROUP BY a.user_id, b.user_id
    HAVING count(DISTINCT campaign_id) >= 3
), reachable AS (
    SELECT user_id, other_id FROM links
    UNION
    SELECT reachable.user_id, links.other_id FROM reachable JOIN links ON reachable.other_id = links.user_id
)
SELECT user_id, min(other_id) AS ring_id, count(*) AS ring_size, linked_users
FROM reachable
JOIN (SELECT user_id, count(*) AS linked_users FROM links GROUP BY user_id) USING (user_id)
GROUP BY user_id, linked_users
