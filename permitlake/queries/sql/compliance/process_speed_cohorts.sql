-- Completion and its speed by starting month.
-- uses: classes_and_exams, compliance_table
WITH people AS (
    SELECT min(event_date) AS started_on, CASE WHEN process_complete THEN greatest(
        min(event_date) FILTER (exam_type = 'medico'), min(event_date) FILTER (exam_type = 'psicologico'),
        min(event_date) FILTER (exam_type = 'coordinacion'), min(event_date) FILTER (is_practice),
        min(event_date) FILTER (class_type LIKE '%teoric%')) - started_on END AS taken
    FROM classes_and_exams JOIN compliance_table USING (subject_id) GROUP BY subject_id, process_complete
)
SELECT date_trunc('month', started_on)::DATE AS cohort_month, count(*) AS subjects,
    count(taken) AS complete_subjects, min(taken)::INTEGER AS min_days,
    quantile_cont(taken, 0.5) AS median_days, quantile_cont(taken, 0.9) AS p90_days
FROM people GROUP BY ALL
