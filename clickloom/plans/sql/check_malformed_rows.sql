WITH records AS (
    SELECT unnest(row_id), faults FROM ${typed_campaign_records}
    UNION ALL SELECT unnest(row_id), faults FROM ${typed_user_records}
    UNION ALL SELECT unnest(row_id), faults FROM ${typed_event_records}
), headers (field, column_name) AS (
    VALUES ('campaign_id', 'CampaignID'), ('campaign_start_date', 'CampaignStartDate'),
           ('campaign_end_date', 'CampaignEndDate'), ('targeting_criteria', 'TargetingCriteria'),
           ('budget', 'Budget'), ('remaining_budget', 'RemainingBudget'), ('user_id', 'UserID'), ('age', 'Age'),
           ('event_id', 'EventID'), ('campaign_name', 'CampaignName'), ('event_ts', 'Timestamp'),
           ('bid_amount', 'BidAmount'), ('ad_cost', 'AdCost'), ('click_ts', 'ClickTimestamp'),
           ('ad_revenue', 'AdRevenue')
)
SELECT delivery_id, file_name, line_no, '' AS column_name, 'field_count' AS fault FROM records WHERE NOT complete
UNION ALL
SELECT delivery_id, file_name, line_no, column_name, pair[2]
FROM (SELECT *, unnest(faults) AS pair FROM records WHERE complete)
JOIN headers ON field = pair[1]
WHERE pair[2] = 'malformed'
