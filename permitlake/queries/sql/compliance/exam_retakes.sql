-- Failed exams and their retakes.
-- uses: silver_exams
WITH per_type AS (
    SELECT subject_id, exam_type, count(*) AS attempts, count(*) FILTER (NOT passed) AS failures,
        min(event_date) FILTER (NOT passed) AS first_failed_on, arg_max(passed, event_date) AS last_passed
    FROM silver_exams WHERE exam_type IN ('medico', 'psicologico', 'coordinacion') GROUP BY ALL
)
SELECT * EXCLUDE (last_passed),
    ((SELECT min(event_date) FROM silver_exams e WHERE e.subject_id = t.subject_id AND e.exam_type = t.exam_type
        AND passed AND event_date > first_failed_on) - first_failed_on)::INTEGER AS days_to_pass,
    last_passed,
    (SELECT count(*) FROM per_type o WHERE o.subject_id = t.subject_id AND o.last_passed) = 3
        AS blocked_by_old_failure
FROM per_type t WHERE failures > 0
