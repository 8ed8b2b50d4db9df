-- Each file's hash and the first file with the same bytes.
SELECT file_id, file_name, strlen(csv_text) AS byte_count, sha256(csv_text) AS file_hash,
    first(file_id) OVER (PARTITION BY csv_text ORDER BY received_at, file_id) AS first_file_id,
    first_file_id <> file_id AS is_redelivery
FROM feed_files
