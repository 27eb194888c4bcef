WITH daily AS (
    SELECT campaign_id, event_ts::DATE AS event_date, sum(ad_cost)::DECIMAL(30, 8) AS spent
    FROM ad_events
    WHERE campaign_id IS NOT NULL
    GROUP BY ALL
), centred AS (
    SELECT *, median(spent) OVER (PARTITION BY campaign_id) AS centre
    FROM daily
    QUALIFY count(*) OVER (PARTITION BY campaign_id) >= 14
), spread AS (
    SELECT *, median(abs(spent - centre)) OVER (PARTITION BY campaign_id) AS deviation FROM centred
)
SELECT campaign_id, event_date, spent::DOUBLE AS day_spending,
       centre::DOUBLE AS median_spending, deviation::DOUBLE AS median_deviation
FROM spread
WHERE deviation > 0 AND abs(spent - centre) > 5 * deviation
