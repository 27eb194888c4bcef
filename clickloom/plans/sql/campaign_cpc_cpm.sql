SELECT campaign_id, cpc, cpm FROM ${campaign_totals} WHERE total_clicks > 0
