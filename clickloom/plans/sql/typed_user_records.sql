WITH raw_users AS ${user_records}
SELECT * FROM ${typed_users}
