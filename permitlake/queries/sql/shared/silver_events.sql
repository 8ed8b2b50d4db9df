-- The feed, person and day of every silver row.
-- uses: silver_classes, silver_exams, silver_registry
SELECT 'classes' AS feed, subject_id, event_date FROM silver_classes
UNION ALL SELECT 'exams', subject_id, event_date FROM silver_exams
UNION ALL SELECT 'registry', subject_id, event_date FROM silver_registry
