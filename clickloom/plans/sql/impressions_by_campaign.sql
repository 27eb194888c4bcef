SELECT campaign_id, total_impressions FROM ${campaign_totals}
