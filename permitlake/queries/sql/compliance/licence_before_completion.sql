-- Licences activated while the record was incomplete.
-- uses: first_activations, classes_and_exams, compliance_table
SELECT a.subject_id, activated_on,
    count(DISTINCT exam_type) FILTER (exam_type IN ('medico', 'psicologico', 'coordinacion')) = 3
        AND bool_and(passed) AS exams_complete_then,
    coalesce(bool_or(class_type LIKE '%teoric%') AND bool_or(is_practice), false) AS training_complete_then,
    process_complete AS complete_now
FROM first_activations a JOIN compliance_table USING (subject_id)
LEFT JOIN classes_and_exams e ON e.subject_id = a.subject_id AND event_date <= activated_on
GROUP BY a.subject_id, activated_on, process_complete HAVING NOT (exams_complete_then AND training_complete_then)
