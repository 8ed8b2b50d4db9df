-- The last usable row per feed, person, type and day.
-- uses: usable_rows
SELECT *, min(batch) OVER (PARTITION BY feed, subject_id, kind, event_date) AS first_batch
FROM usable_rows
QUALIFY row_number() OVER (
    PARTITION BY feed, subject_id, kind, event_date ORDER BY loaded_at DESC, file_id DESC, row_seq DESC) = 1
