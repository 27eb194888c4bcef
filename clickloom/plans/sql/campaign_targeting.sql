SELECT row_id, target_age_min, target_age_max, target_interest, target_location
FROM ${typed_campaigns}
WHERE NOT list_has_any(faults, [['targeting_criteria', 'missing'], ['targeting_criteria', 'malformed']])
