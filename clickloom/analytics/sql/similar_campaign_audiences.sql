WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY campaign_id) AS size
    FROM (SELECT DISTINCT campaign_id, user_id FROM ${identified_events})
    QUALIFY size >= 10
)
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS shared_users,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members AS a
JOIN members AS b ON a.user_id = b.user_id AND a.campaign_id < b.campaign_id
GROUP BY a.campaign_id, b.campaign_id, a.size, b.size
HAVING jaccard >= 0.5
