SELECT campaign_id, total_clicks FROM ${campaign_totals} WHERE total_clicks > 0
