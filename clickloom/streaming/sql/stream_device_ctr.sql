SELECT time_bucket(INTERVAL 6 HOURS, event_ts) - to_hours(hours_back) AS period_start, device,
       count(*) AS total_impressions, count(*) FILTER (was_clicked) AS total_clicks,
       round(1e6 * total_clicks / total_impressions) / 1e4 AS click_through_rate
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM ad_events)
GROUP BY period_start, device
