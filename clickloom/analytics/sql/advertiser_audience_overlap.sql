WITH widest AS (
    SELECT advertiser_name, list(DISTINCT user_id) AS audience
    FROM ${identified_events}
    JOIN campaigns USING (campaign_id)
    GROUP BY advertiser_name
    ORDER BY len(audience) DESC, advertiser_name
    LIMIT 20
)
SELECT a.advertiser_name AS advertiser_a, b.advertiser_name AS advertiser_b,
       len(a.audience) AS users_a, len(b.audience) AS users_b,
       len(list_intersect(a.audience, b.audience)) AS shared_users,
       shared_users / (users_a + users_b - shared_users) AS jaccard
FROM widest AS a
JOIN widest AS b ON a.advertiser_name < b.advertiser_name
