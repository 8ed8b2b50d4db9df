-- The silver classes numbered by person, day and type.
-- uses: silver_classes
SELECT row_number() OVER (ORDER BY subject_id, event_date, class_type NULLS FIRST) AS class_key, *
FROM silver_classes
