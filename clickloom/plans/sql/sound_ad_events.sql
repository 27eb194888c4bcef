SELECT * EXCLUDE (faults) FROM ${typed_ad_events} WHERE len(faults) = 0
