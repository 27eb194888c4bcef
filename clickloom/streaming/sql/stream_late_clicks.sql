WITH reports AS ${sound_ad_events}
SELECT shown.row_id AS impression_row_id, click.row_id AS click_row_id, event_id, click.campaign_id,
       click.ad_revenue::DOUBLE AS ad_revenue,
       (epoch_us(click.received_at) - epoch_us(shown.received_at)) / 1e6 AS lag_seconds
FROM reports AS shown
JOIN reports AS click USING (event_id)
WHERE click.was_clicked AND NOT shown.was_clicked
  AND click.received_at BETWEEN shown.received_at AND shown.received_at + INTERVAL 24 HOURS
