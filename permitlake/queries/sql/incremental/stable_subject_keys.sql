-- People keyed by the load that first brought them, then by id.
-- uses: usable_rows
SELECT subject_id, row_number() OVER (ORDER BY min(batch), subject_id) AS subject_key, min(batch) AS first_batch
FROM usable_rows GROUP BY subject_id
