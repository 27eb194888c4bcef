WITH raw_ad_events AS ${event_records}
SELECT * FROM ${typed_ad_events}
