WITH history AS ${campaign_history}, placed AS (
    SELECT *, (
        SELECT coalesce(max(version_no), 0)
        FROM history
        WHERE history.campaign_id = ad_events.campaign_id AND (valid_from IS NULL OR valid_from <= event_ts)
    ) AS version_no
    FROM ad_events
    WHERE campaign_id IS NOT NULL
), spent AS (
    SELECT campaign_id, version_no, count(*) AS shown, count(*) FILTER (was_clicked) AS clicked,
           sum(ad_cost) AS paid, sum(ad_revenue) AS earned
    FROM placed
    GROUP BY campaign_id, version_no
), listed AS (
    SELECT campaign_id, version_no, valid_from, valid_to, budget,
           coalesce(shown, 0) AS total_impressions, coalesce(clicked, 0) AS total_clicks,
           coalesce(paid, 0)::DOUBLE AS total_spending, coalesce(earned, 0)::DOUBLE AS total_revenue,
           (sum(coalesce(paid, 0)) OVER (PARTITION BY campaign_id ORDER BY version_no))::DOUBLE AS spending_to_date
    FROM history FULL JOIN spent USING (campaign_id, version_no)
)
SELECT *, spending_to_date / nullif(budget, 0) AS budget_used FROM listed
