SELECT event_id, 'click_without_time' AS issue FROM ad_events WHERE was_clicked AND click_ts IS NULL
UNION ALL SELECT event_id, 'time_without_click' FROM ad_events WHERE NOT was_clicked AND click_ts IS NOT NULL
UNION ALL SELECT event_id, 'click_before_impression' FROM ad_events WHERE click_ts < event_ts
UNION ALL SELECT event_id, 'revenue_without_click' FROM ad_events WHERE NOT was_clicked AND ad_revenue <> 0
UNION ALL SELECT event_id, 'cost_above_bid' FROM ad_events WHERE ad_cost > bid_amount
UNION ALL SELECT event_id, 'negative_amount' FROM ad_events WHERE bid_amount < 0 OR ad_cost < 0 OR ad_revenue < 0
UNION ALL
SELECT event_id, 'outside_campaign_dates'
FROM ad_events JOIN campaigns USING (campaign_id)
WHERE event_ts::DATE NOT BETWEEN campaign_start_date AND campaign_end_date
