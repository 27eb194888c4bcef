SELECT campaign_id, click_through_rate FROM ${campaign_totals} WHERE total_clicks > 0
