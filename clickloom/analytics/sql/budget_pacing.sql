WITH running AS (
    SELECT *, (
        SELECT coalesce(sum(ad_cost), 0)
        FROM ad_events
        WHERE ad_events.campaign_id = campaigns.campaign_id AND event_ts::DATE <= DATE '2024-12-30'
    ) AS spent
    FROM campaigns
    WHERE DATE '2024-12-30' BETWEEN campaign_start_date AND campaign_end_date
)
SELECT campaign_id, spent::DOUBLE AS spending_to_date,
       budget::DOUBLE * (DATE '2024-12-30' - campaign_start_date + 1) / (campaign_end_date - campaign_start_date + 1)
           AS planned_spending,
       spent / nullif(planned_spending, 0) AS pace,
       (remaining_budget - (budget - spent))::DOUBLE AS remaining_gap
FROM running
