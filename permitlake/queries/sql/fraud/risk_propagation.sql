-- Instructors' risk scores after ten iterations.
-- uses: student_links, compliance_table
WITH RECURSIVE links AS (
    SELECT subject_id, instructor, (risk_tier = 'CRITICO')::INT AS base
    FROM student_links JOIN compliance_table USING (subject_id)
), scores(iteration, instructor, risk_score) AS (
    SELECT 1, instructor, avg(base) FROM links GROUP BY instructor
    UNION ALL
    SELECT iteration + 1, instructor, avg(person_score)
    FROM (
        SELECT iteration, instructor, base / 2 + avg(risk_score) OVER (PARTITION BY subject_id) / 2 AS person_score
        FROM links JOIN scores USING (instructor) WHERE iteration < 10
    ) GROUP BY iteration, instructor
)
SELECT instructor, count(*) AS subjects, sum(base)::BIGINT AS critical_subjects, risk_score
FROM links JOIN scores USING (instructor) WHERE iteration = 10 GROUP BY ALL
