-- A row without a row_id keeps the columns of an empty feed in the result.
WITH cells AS (
    SELECT 'raw_campaigns' AS feed, row_id, column_name, cell
    FROM (FROM raw_campaigns UNION ALL BY NAME SELECT NULL AS row_id)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, received_at))))
    UNION ALL
    SELECT 'raw_users', row_id, column_name, cell
    FROM (FROM raw_users UNION ALL BY NAME SELECT NULL AS row_id)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, received_at))))
    UNION ALL
    SELECT 'raw_ad_events', row_id, column_name, cell
    FROM (FROM raw_ad_events UNION ALL BY NAME SELECT NULL AS row_id)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, received_at))))
)
SELECT feed, column_name,
       count(row_id) AS total_rows,
       count(row_id) FILTER (cell IS NULL) AS null_rows,
       count(*) FILTER (cell = '') AS empty_rows,
       count(DISTINCT cell) AS distinct_values,
       max(length(cell))::INTEGER AS max_length,
       first(cell ORDER BY copies DESC, cell) AS top_value,
       max(copies) AS top_rows
FROM (SELECT *, count(cell) OVER (PARTITION BY feed, column_name, cell) AS copies FROM cells)
GROUP BY feed, column_name
