SELECT campaign_id,
       count(*) FILTER (NOT is_current) AS previous_impressions,
       count(*) FILTER (is_current) AS current_impressions,
       coalesce(sum(ad_cost) FILTER (NOT is_current), 0)::DOUBLE AS previous_spending,
       coalesce(sum(ad_cost) FILTER (is_current), 0)::DOUBLE AS current_spending,
       100 * avg(was_clicked::INTEGER) FILTER (NOT is_current) AS previous_ctr,
       100 * avg(was_clicked::INTEGER) FILTER (is_current) AS current_ctr,
       (current_spending - previous_spending) / nullif(previous_spending, 0) AS spending_growth
FROM (SELECT *, event_ts >= TIMESTAMP '2024-11-30 23:47:12' AS is_current FROM ad_events)
WHERE campaign_id IS NOT NULL AND event_ts >= TIMESTAMP '2024-10-30 23:47:12'
GROUP BY campaign_id
