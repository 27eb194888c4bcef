-- Every row of the event feed, typed, with the list of its faults.
WITH stripped AS (
    SELECT *,
           replace(regexp_replace(regexp_replace(event_id, '^urn:uuid:', ''), '^\{(.*)\}$', '\1'), '-', '') AS digits,
           regexp_replace(campaign_name, '^Campaign_', '') AS campaign_id
    FROM raw_ad_events
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(digits, '[0-9a-fA-F]{32}') THEN lower(digits) END AS typed_event_id,
           CASE WHEN regexp_full_match(COLUMNS('^(user_id|campaign_id)$'), ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(COLUMNS('^(user_id|campaign_id)$') AS BIGINT) END AS 'typed_\1',
           CASE WHEN regexp_full_match(COLUMNS('^(bid_amount|ad_cost|ad_revenue)$'),
                                       ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN TRY_CAST(COLUMNS('^(bid_amount|ad_cost|ad_revenue)$') AS DECIMAL(18, 4)) END AS 'typed_\1',
           CASE WHEN regexp_full_match(COLUMNS('^(event_ts|click_ts)$'),
                    '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?(Z|[+-]\d\d:\d\d)?)?')
                THEN TRY_CAST(regexp_replace(COLUMNS('^(event_ts|click_ts)$'), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
           END AS 'typed_\1'
    FROM stripped
), judged AS (
    SELECT *, list_filter(
        [
            [field[1], CASE WHEN coalesce(field[2], '') = '' THEN 'missing' WHEN field[3] THEN 'malformed' END]
            FOR field IN [
                ('event_id', event_id, typed_event_id IS NULL),
                ('user_id', user_id, typed_user_id IS NULL),
                ('campaign_name', campaign_name, typed_campaign_id IS NULL),
                ('event_ts', event_ts, typed_event_ts IS NULL),
                ('bid_amount', bid_amount, typed_bid_amount IS NULL),
                ('ad_cost', ad_cost, typed_ad_cost IS NULL),
                ('ad_revenue', ad_revenue, typed_ad_revenue IS NULL)
            ]
        ] || [
            ['device', CASE WHEN device IS NULL THEN 'missing' WHEN length(device) > 20 THEN 'too_long' END],
            ['click_ts', CASE WHEN click_ts <> '' AND typed_click_ts IS NULL THEN 'malformed' END]
        ],
        lambda pair: pair[2] IS NOT NULL
    ) AS faults
    FROM parsed
)
SELECT row_id, received_at, typed_event_id AS event_id, typed_user_id AS user_id,
       typed_campaign_id AS campaign_id, typed_event_ts AS event_ts, replace(device, '|', ';') AS device,
       typed_bid_amount AS bid_amount, typed_ad_cost AS ad_cost,
       coalesce(was_clicked = 'True', false) AS was_clicked,
       typed_click_ts AS click_ts, typed_ad_revenue AS ad_revenue, faults
FROM judged
