-- Each file's audit records and stored rows after an ingestion at the year-end close and a reload of the exams.
WITH offered AS (
    SELECT i.*, file_name,
        i.feed != 'exams' OR received_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' AS in_first,
        i.feed = 'exams' AND received_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AS in_second
    FROM ${ingest_files} i JOIN feed_files USING (file_id)
), ingested AS (
    SELECT *, bool_or(in_second AND accepted) OVER () AS succeeded, in_second AND succeeded AS reloaded,
        reloaded OR NOT (feed = 'exams' AND succeeded) AS is_stored
    FROM offered
)
SELECT file_id, feed, file_name, in_first::BIGINT + reloaded::BIGINT AS audit_records,
    if(reloaded, DATE '2026-04-01', DATE '2026-01-01') AS ingested_on,
    if(is_stored, coalesce(valid_rows, 0), 0) AS bronze_rows,
    if(is_stored, coalesce(error_rows, 0), 0) AS quarantined_rows
FROM ingested WHERE in_first OR reloaded
