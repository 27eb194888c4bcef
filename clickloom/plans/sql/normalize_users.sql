SELECT * EXCLUDE (items) FROM ${sound_users}
