-- The values of unrequired columns on the lines that reach silver.
-- uses: file_records
WITH survivors AS (
    SELECT feed, file_id, row_seq::BIGINT AS line_no, subject_id
    FROM ${latest_rows: raw_rows=raw_rows_from_files}
    QUALIFY feed <> 'registry' OR event_date = max(event_date) OVER (PARTITION BY feed, subject_id)
), named AS (
    SELECT *, unnest(list_distinct(header)) AS column_name FROM survivors JOIN file_records USING (file_id, line_no)
)
SELECT feed, file_id, line_no, subject_id, column_name, cells[list_position(header, column_name)] AS column_value
FROM named WHERE NOT list_contains(required, column_name) AND column_value IS NOT NULL
