WITH terms AS (
    SELECT campaign_id, total_impressions AS n, total_clicks AS c, 1.96::DOUBLE AS z,
           z * sqrt(c * (n - c) / n + z * z / 4) AS margin
    FROM ${campaign_totals}
)
SELECT campaign_id, n AS total_impressions, c AS total_clicks,
       CASE WHEN c = 0 THEN 0 ELSE 100 * (c + z * z / 2 - margin) / (n + z * z) END AS ctr_low,
       CASE WHEN c = n THEN 100 ELSE 100 * (c + z * z / 2 + margin) / (n + z * z) END AS ctr_high
FROM terms
