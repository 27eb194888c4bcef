WITH judged AS (
    SELECT campaign_id, ad_cost,
           age BETWEEN target_age_min AND target_age_max AS by_age,
           lower(trim(user_location, ' ')) = lower(trim(target_location, ' ')) AND trim(user_location, ' ') <> ''
               AS by_location,
           held.interest IS NOT NULL AS by_interest
    FROM ad_events
    JOIN campaigns USING (campaign_id)
    JOIN users USING (user_id)
    LEFT JOIN ${matchable_interests} AS held
        ON held.user_id = users.user_id AND held.interest = lower(trim(target_interest, ' '))
)
SELECT campaign_id, count(*) AS total_impressions,
       count(*) FILTER (by_age) AS age_matches,
       count(*) FILTER (by_location) AS location_matches,
       count(*) FILTER (by_interest) AS interest_matches,
       count(*) FILTER (by_age AND by_location AND by_interest) AS full_matches,
       coalesce(sum(ad_cost) FILTER (NOT (by_age AND by_location AND by_interest)), 0)::DOUBLE AS off_target_spending
FROM judged
GROUP BY campaign_id
