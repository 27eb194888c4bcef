WITH RECURSIVE fitted AS (
    SELECT 0 AS pass, campaign_id, device, count(*) AS shown, count(*) FILTER (was_clicked) AS clicked,
           0::DOUBLE AS rate, 1::DOUBLE AS factor
    FROM ad_events
    WHERE campaign_id IS NOT NULL
    GROUP BY campaign_id, device
    UNION ALL
    SELECT pass + 1, campaign_id, device, shown, clicked, new_rate,
           coalesce(sum(clicked) OVER (PARTITION BY device)
                    / nullif(sum(shown * new_rate) OVER (PARTITION BY device), 0), 0)
    FROM (
        SELECT *, coalesce(sum(clicked) OVER (PARTITION BY campaign_id)
                           / nullif(sum(shown * factor) OVER (PARTITION BY campaign_id), 0), 0) AS new_rate
        FROM fitted
        WHERE pass < 10
    )
), final AS (
    SELECT * FROM fitted WHERE pass = 10
)
SELECT campaign_id, sum(shown)::BIGINT AS total_impressions, sum(clicked) / sum(shown) * 100 AS raw_ctr,
       100 * any_value(rate) * (SELECT sum(shown * factor) / sum(shown) FROM final) AS adjusted_ctr
FROM final
GROUP BY campaign_id
