SELECT * FROM ${ctr_by_campaign} ORDER BY click_through_rate DESC, campaign_id LIMIT 5
