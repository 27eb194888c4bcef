SELECT device, round(1e6 * count(*) FILTER (was_clicked) / count(*)) / 1e4 AS click_through_rate
FROM ${recent_events}
GROUP BY device
HAVING bool_or(was_clicked)
