-- Who has taught whom.
-- uses: silver_classes
SELECT DISTINCT subject_id, instructor FROM silver_classes WHERE instructor IS NOT NULL
