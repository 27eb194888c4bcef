SELECT row_id, received_at,
       fields[list_position(headers, 'EventID')] AS event_id,
       fields[list_position(headers, 'UserID')] AS user_id,
       fields[list_position(headers, 'CampaignName')] AS campaign_name,
       fields[list_position(headers, 'Device')] AS device,
       fields[list_position(headers, 'Timestamp')] AS event_ts,
       fields[list_position(headers, 'BidAmount')] AS bid_amount,
       fields[list_position(headers, 'AdCost')] AS ad_cost,
       fields[list_position(headers, 'WasClicked')] AS was_clicked,
       fields[list_position(headers, 'ClickTimestamp')] AS click_ts,
       fields[list_position(headers, 'AdRevenue')] AS ad_revenue
FROM ${csv_records}
WHERE file_name = 'ad_events.csv'
