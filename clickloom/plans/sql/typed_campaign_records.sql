WITH raw_campaigns AS (
    SELECT row_id, received_at,
           fields[list_position(headers, 'CampaignID')] AS campaign_id,
           fields[list_position(headers, 'AdvertiserName')] AS advertiser_name,
           fields[list_position(headers, 'CampaignName')] AS campaign_name,
           fields[list_position(headers, 'CampaignStartDate')] AS campaign_start_date,
           fields[list_position(headers, 'CampaignEndDate')] AS campaign_end_date,
           fields[list_position(headers, 'TargetingCriteria')] AS targeting_criteria,
           fields[list_position(headers, 'AdSlotSize')] AS ad_slot_size,
           fields[list_position(headers, 'Budget')] AS budget,
           fields[list_position(headers, 'RemainingBudget')] AS remaining_budget
    FROM ${csv_records}
    WHERE file_name = 'campaigns.csv'
)
SELECT * FROM ${typed_campaigns}
