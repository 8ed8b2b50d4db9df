-- The data lines of the accepted files, with null tokens replaced.
-- uses: file_lines, file_headers
SELECT file_id, line_no, header, required, len(fields) > len(header) AS malformed,
    list_transform(fields, lambda f: CASE WHEN len(fields) <= len(header)
        AND f NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', '<NA>', 'NULL', 'null', 'NaN', 'nan', 'None')
        THEN f END) AS cells
FROM file_lines JOIN file_headers USING (file_id)
WHERE accepted AND line_no > 0
