-- Each file's audit record.
-- uses: file_headers, file_records
WITH counts AS (
    SELECT h.file_id, count(line_no) AS raw_rows,
        count(*) FILTER (subject_id IS NOT NULL AND NOT repeated) AS valid_rows,
        raw_rows - valid_rows AS error_rows, count(*) FILTER (malformed) AS malformed_rows,
        count(*) FILTER (NOT malformed AND subject_id IS NULL) AS invalid_id_rows,
        count(*) FILTER (subject_id IS NOT NULL AND repeated) AS duplicate_rows
    FROM file_headers h
    LEFT JOIN file_records r USING (file_id)
    LEFT JOIN ${parsed_rows: raw_rows=raw_rows_from_files} p ON p.file_id = r.file_id AND row_seq = line_no
    WHERE accepted GROUP BY h.file_id
)
SELECT file_id, f.feed, accepted, sha256(csv_text) AS file_hash, counts.* EXCLUDE (file_id)
FROM feed_files f JOIN file_headers USING (file_id) LEFT JOIN counts USING (file_id)
