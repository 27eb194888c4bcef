SELECT * EXCLUDE (row_id, received_at)
       REPLACE (bid_amount::DOUBLE AS bid_amount, ad_cost::DOUBLE AS ad_cost, ad_revenue::DOUBLE AS ad_revenue),
       row_id
FROM ${usable_ad_events}
QUALIFY row_id = min(row_id) OVER (PARTITION BY event_id)
