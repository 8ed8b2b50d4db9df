-- The exact raw class rows per id and per instructor.
-- uses: parsed_rows
WITH keys AS (
    SELECT unnest(['subject', 'instructor']) AS key_kind, unnest([subject_id::VARCHAR, instructor]) AS key_value
    FROM parsed_rows WHERE feed = 'classes'
)
SELECT *, count(*) AS key_rows FROM keys WHERE key_value IS NOT NULL GROUP BY ALL
