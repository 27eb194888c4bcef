SELECT * EXCLUDE (faults) FROM ${typed_campaigns} WHERE len(faults) = 0
