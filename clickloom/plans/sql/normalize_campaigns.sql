SELECT * EXCLUDE (received_at) REPLACE (budget::DOUBLE AS budget, remaining_budget::DOUBLE AS remaining_budget)
FROM ${sound_campaigns}
