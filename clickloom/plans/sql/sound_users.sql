SELECT * EXCLUDE (faults) FROM ${typed_users} WHERE len(faults) = 0
