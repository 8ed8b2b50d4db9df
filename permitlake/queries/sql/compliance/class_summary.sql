-- Each person's classes.
-- uses: silver_classes
SELECT subject_id, count(*) FILTER (class_type LIKE '%teoric%') AS theory_classes,
    count(*) FILTER (is_practice) AS practice_classes, coalesce(sum(class_hours), 0)::BIGINT AS total_hours,
    max(event_date) AS last_class_date, theory_classes > 0 AND practice_classes > 0 AS training_complete
FROM silver_classes GROUP BY subject_id
