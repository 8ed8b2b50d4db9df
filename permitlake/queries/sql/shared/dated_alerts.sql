-- The findings of the four rules, keyed, with the day of their evidence.
-- uses: alert_fast_training, alert_licence_without_exams, alert_conflicting_results
-- uses: alert_instructor_overload, dim_subject
WITH found(alert_type, severity, rank, subject_id, topic, event_date, detail) AS (
    SELECT 'F2_CEA_MUY_RAPIDO', 'ALTA', subject_id, subject_id, NULL::VARCHAR, event_date, detail
    FROM alert_fast_training
    UNION ALL SELECT 'F3_LICENCIA_SIN_CRC', 'CRITICA', subject_key, subject_id, NULL, event_date, detail
    FROM alert_licence_without_exams JOIN dim_subject USING (subject_id)
    UNION ALL SELECT 'F4_RESULTADO_CONTRADICTORIO', 'CRITICA', subject_id, subject_id, exam_type, event_date, detail
    FROM alert_conflicting_results
    UNION ALL SELECT 'F5_INSTRUCTOR_SOBRECARGADO', 'MEDIA', NULL, NULL, instructor, event_date, detail
    FROM alert_instructor_overload
)
SELECT row_number() OVER (ORDER BY alert_type, rank, topic, event_date) AS alert_key, * EXCLUDE (rank) FROM found
