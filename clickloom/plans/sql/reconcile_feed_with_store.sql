WITH feed AS (
    SELECT * EXCLUDE (row_id, received_at)
    FROM ${sound_ad_events}
    QUALIFY row_id = max(row_id) OVER (PARTITION BY event_id)
), same AS (
    SELECT * FROM feed INTERSECT SELECT * FROM ad_events
), classed AS (
    SELECT coalesce(kept.event_ts, feed.event_ts)::DATE AS event_date,
           CASE WHEN feed.event_id IS NULL THEN 'only_stored'
                WHEN kept.event_id IS NULL THEN 'only_feed'
                WHEN feed.event_id IN (SELECT event_id FROM same) THEN 'identical'
                ELSE 'different' END AS kind,
           feed.ad_cost - coalesce(kept.ad_cost, 0) AS change
    FROM ad_events AS kept
    FULL JOIN feed ON kept.event_id = feed.event_id
)
SELECT event_date,
       count(*) FILTER (kind = 'only_stored') AS only_stored,
       count(*) FILTER (kind = 'only_feed') AS only_feed,
       count(*) FILTER (kind = 'identical') AS identical,
       count(*) FILTER (kind = 'different') AS different,
       coalesce(sum(change), 0)::DOUBLE AS cost_change
FROM classed
GROUP BY event_date
