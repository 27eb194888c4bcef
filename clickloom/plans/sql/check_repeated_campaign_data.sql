WITH compared AS (
    SELECT row_id, campaign_id,
           unnest(['advertiser_name', 'ad_slot_size']) AS column_name,
           unnest([raw.advertiser_name, raw.ad_slot_size]) AS feed_value,
           unnest([campaigns.advertiser_name, campaigns.ad_slot_size]) AS stored_value
    FROM raw_ad_events AS raw
    JOIN ${typed_ad_events} USING (row_id)
    JOIN campaigns USING (campaign_id)
)
SELECT campaign_id, column_name, feed_value, stored_value, count(*) AS feed_rows, min(row_id) AS first_row_id
FROM compared
WHERE feed_value <> stored_value
GROUP BY ALL
