SELECT * FROM ${interest_items} WHERE user_id IS NOT NULL AND length(interest) <= 20
