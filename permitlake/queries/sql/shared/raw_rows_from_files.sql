-- The well-formed lines of the accepted files as raw rows.
-- uses: csv_scan
SELECT feed, received_at AS loaded_at, line_no AS row_seq, csv_scan.* EXCLUDE (line_no, malformed)
FROM csv_scan JOIN feed_files USING (file_id)
WHERE NOT malformed
