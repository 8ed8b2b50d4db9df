-- The last copy of each raw row with a valid id.
-- uses: parsed_rows
SELECT feed, row_seq, subject_id, class_hours, raw_event_date AS event_date, row_hash
FROM parsed_rows WHERE subject_id IS NOT NULL AND NOT repeated
