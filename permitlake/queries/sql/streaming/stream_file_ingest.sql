-- Each distinct content of a feed, counted once.
-- uses: ingest_files
SELECT feed, file_hash, count(*) AS deliveries, accepted, coalesce(valid_rows, 0) AS valid_rows,
    coalesce(error_rows, 0) AS error_rows
FROM ingest_files GROUP BY ALL
