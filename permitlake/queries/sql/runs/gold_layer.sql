-- The size and keys of each star table.
-- uses: dim_subject, dim_date, dim_instructor, dim_registry, fact_classes, fact_exams
SELECT 'fact_classes' AS table_name, count(*) AS row_count, min(class_key) AS min_key, max(class_key) AS max_key,
    count(DISTINCT subject_key) AS distinct_subjects, count(DISTINCT date_key) AS distinct_days,
    count(DISTINCT instructor_key) AS distinct_instructors
FROM fact_classes
UNION ALL SELECT 'fact_exams', count(*), min(exam_key), max(exam_key),
    count(DISTINCT subject_key), count(DISTINCT date_key), NULL FROM fact_exams
UNION ALL SELECT 'dim_registry', count(*), min(registry_key), max(registry_key),
    count(DISTINCT subject_key), count(DISTINCT date_key), NULL FROM dim_registry
UNION ALL SELECT 'dim_subject', count(*), min(subject_key), max(subject_key), count(*), NULL, NULL FROM dim_subject
UNION ALL SELECT 'dim_date', count(*), min(date_key), max(date_key), NULL, count(*), NULL FROM dim_date
UNION ALL SELECT 'dim_instructor', count(*), min(instructor_key), max(instructor_key), NULL, NULL, count(*)
FROM dim_instructor
