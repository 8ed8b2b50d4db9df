-- Each file with its header and the fields that its feed requires.
-- uses: file_lines, required_fields
SELECT f.file_id, feed, coalesce(fields, []) AS header, required,
    coalesce(list_has_all(coalesce(fields, []), required), false) AS accepted
FROM feed_files f
LEFT JOIN file_lines l ON l.file_id = f.file_id AND line_no = 0
LEFT JOIN required_fields USING (feed)
