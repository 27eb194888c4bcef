-- Every row of the user feed, typed, with its interest items and the list of its faults.
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(user_id, ' *[+-]?[0-9]+ *') THEN TRY_CAST(user_id AS BIGINT) END AS id,
           CASE WHEN regexp_full_match(age, ' *[+-]?[0-9]+ *') THEN TRY_CAST(age AS INTEGER) END AS years
    FROM raw_users
), judged AS (
    SELECT *, list_filter([
        ['user_id', CASE WHEN coalesce(user_id, '') = '' THEN 'missing' WHEN id IS NULL THEN 'malformed' END],
        ['age', CASE WHEN coalesce(age, '') = '' THEN 'missing' WHEN years IS NULL THEN 'malformed' END],
        ['gender', CASE WHEN gender IS NULL THEN 'missing'
                        WHEN gender NOT IN ('Male', 'Female', 'Non-Binary', 'Non_Binary') THEN 'bad_gender' END],
        ['user_location', CASE WHEN user_location IS NULL THEN 'missing'
                               WHEN length(user_location) > 30 THEN 'too_long' END]
    ], lambda pair: pair[2] IS NOT NULL) AS faults
    FROM parsed
)
SELECT row_id, id AS user_id, years AS age, replace(gender, '_', '-') AS gender, user_location,
       string_split(coalesce(interests, ''), ',') AS items, faults
FROM judged
