-- Every record with its fields and its header's names. Its row_id locates it and tells if the counts agree.
WITH split AS (
    SELECT *,
           CASE WHEN file_name = 'ad_events.csv' THEN string_split(trim(line, ' ' || chr(9)), ',')
                ELSE [
                    CASE WHEN regexp_full_match(field, '"([^"]|"")*"') THEN replace(field[2:-2], '""', '"')
                         ELSE field END
                    FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
                ]
           END AS fields
    FROM csv_lines
)
SELECT {'delivery_id': delivery_id, 'file_name': file_name, 'line_no': record.line_no,
        'complete': len(record.fields) = len(head.fields)} AS row_id,
       NULL AS received_at, file_name, record.fields, head.fields AS headers
FROM split AS record
JOIN split AS head USING (delivery_id, file_name)
WHERE head.line_no = 1 AND record.line_no <> 1 AND record.line <> ''
