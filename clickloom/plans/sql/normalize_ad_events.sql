SELECT * EXCLUDE (received_at)
       REPLACE (bid_amount::DOUBLE AS bid_amount, ad_cost::DOUBLE AS ad_cost, ad_revenue::DOUBLE AS ad_revenue)
FROM ${sound_ad_events}
