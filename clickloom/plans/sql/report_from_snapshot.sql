WITH merged AS (
    SELECT * EXCLUDE (row_id, received_at)
    FROM (SELECT * FROM ad_events UNION ALL BY NAME SELECT * FROM ${usable_ad_events})
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY row_id DESC NULLS LAST) = 1
)
SELECT 'kept' AS stage, * FROM ${report_suite}
UNION ALL
SELECT 'renewed', * FROM (WITH ad_events AS (SELECT * FROM merged) SELECT * FROM ${report_suite})
