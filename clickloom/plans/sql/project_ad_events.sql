SELECT row_id, raw.event_id, typed.user_id, typed.campaign_id, raw.event_ts, typed.device,
       raw.bid_amount, raw.ad_cost, raw.was_clicked, raw.click_ts, raw.ad_revenue
FROM raw_ad_events AS raw
JOIN ${typed_ad_events} AS typed USING (row_id)
