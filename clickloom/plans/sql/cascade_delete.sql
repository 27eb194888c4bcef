SELECT table_name, row_key
FROM ${stored_keys} AS kept
WHERE NOT EXISTS (SELECT 1 FROM delete_requests AS request WHERE request.user_id = kept.user_id)
  AND NOT EXISTS (SELECT 1 FROM delete_requests AS request WHERE request.campaign_id = kept.campaign_id)
