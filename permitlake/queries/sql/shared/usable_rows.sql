-- The rows with a valid id and a readable day.
-- uses: parsed_rows
SELECT * FROM parsed_rows WHERE subject_id IS NOT NULL AND event_date IS NOT NULL
