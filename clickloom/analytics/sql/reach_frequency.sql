SELECT campaign_id, count(*) AS reached_users, sum(times) / count(*) AS mean_frequency, max(times) AS max_frequency,
       count(*) FILTER (times = 1) AS seen_once,
       count(*) FILTER (times = 2) AS seen_twice,
       count(*) FILTER (times >= 3) AS seen_more
FROM (SELECT campaign_id, user_id, count(*) AS times FROM ${identified_events} GROUP BY ALL)
GROUP BY campaign_id
