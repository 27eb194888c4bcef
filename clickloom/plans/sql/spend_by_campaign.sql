SELECT campaign_id, total_spending FROM ${campaign_totals}
