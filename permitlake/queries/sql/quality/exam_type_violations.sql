-- Exams of unrecognised types.
-- uses: silver_exams
SELECT coalesce(exam_type, 'NONE') AS exam_type, count(*) AS exams, count(DISTINCT subject_id) AS subjects
FROM silver_exams WHERE coalesce(exam_type, '') NOT IN ('medico', 'psicologico', 'coordinacion') GROUP BY ALL
