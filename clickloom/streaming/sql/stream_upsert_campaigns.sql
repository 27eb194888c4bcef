SELECT * EXCLUDE (outcome)
FROM ${upsert_campaigns}
LEFT JOIN (SELECT campaign_id, max(row_id) AS source_row_id FROM ${sound_campaigns} GROUP BY ALL) USING (campaign_id)
