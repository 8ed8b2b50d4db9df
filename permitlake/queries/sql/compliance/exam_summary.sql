-- Each person's exams.
-- uses: silver_exams
SELECT subject_id, count(*) FILTER (exam_type = 'medico') > 0 AS has_medical,
    count(*) FILTER (exam_type = 'psicologico') > 0 AS has_psychological,
    count(*) FILTER (exam_type = 'coordinacion') > 0 AS has_coordination,
    count(*) AS exams, count(*) FILTER (passed) AS passed_exams, exams - passed_exams AS failed_exams,
    max(event_date) AS last_exam_date, has_medical AND has_psychological AND has_coordination AS has_all_types,
    bool_and(passed) AS all_passed, has_all_types AND all_passed AS exams_complete
FROM silver_exams GROUP BY subject_id
