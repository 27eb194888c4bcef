SELECT * FROM ad_events WHERE event_ts >= TIMESTAMP '2024-11-30 23:47:12'
