-- Each person's fraud features.
-- uses: compliance_table, silver_classes, silver_exams, classes_and_exams, student_links
-- uses: alert_instructor_overload, first_activations, training_spans
WITH rates AS (
    SELECT instructor, avg(passed::INT) AS rate FROM student_links JOIN silver_exams USING (subject_id) GROUP BY ALL
), students AS (
    SELECT subject_id, count(*) AS taken, avg((isodow(event_date) >= 6)::INT) AS weekend_share,
        avg((detail IS NOT NULL)::INT) AS overloaded_share, max(rate) AS instructor_pass_rate
    FROM silver_classes
    LEFT JOIN alert_instructor_overload USING (instructor, event_date)
    LEFT JOIN rates USING (instructor)
    GROUP BY subject_id
), starts AS (
    SELECT subject_id, min(event_date) AS started_on FROM classes_and_exams GROUP BY ALL
)
SELECT subject_id, coalesce(taken, 0) AS classes, coalesce(c.total_hours, 0) AS total_hours,
    coalesce(c.exams, 0) AS exams, span_days, weekend_share, overloaded_share, failed_exams / c.exams AS fail_share,
    (activated_on - started_on)::INTEGER AS days_to_licence, instructor_pass_rate
FROM compliance_table c
LEFT JOIN students USING (subject_id) LEFT JOIN training_spans USING (subject_id)
LEFT JOIN starts USING (subject_id) LEFT JOIN first_activations USING (subject_id)
