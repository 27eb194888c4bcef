SELECT gender, count(*) AS feed_rows, min(row_id) AS first_row_id
FROM raw_users
WHERE gender NOT IN ('Male', 'Female', 'Non-Binary', 'Non_Binary')
GROUP BY gender
