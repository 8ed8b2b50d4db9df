-- The alert log of exams both passed and failed.
-- uses: alert_conflicting_results
SELECT subject_id, exam_type, event_date, 'CRITICA' AS severity, detail FROM alert_conflicting_results
