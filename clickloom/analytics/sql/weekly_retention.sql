WITH dated AS (
    SELECT user_id, was_clicked, date_trunc('week', event_ts)::DATE AS monday,
           min(monday) OVER (PARTITION BY user_id) AS cohort_week
    FROM ad_events
    WHERE user_id IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM dated GROUP BY cohort_week
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INTEGER AS weeks_since, cohort_users,
       count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) FILTER (was_clicked) AS clicking_users,
       active_users / cohort_users AS retention
FROM dated
JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, monday, cohort_users
