-- The open alerts for active licences without exams.
-- uses: alert_licence_without_exams
SELECT subject_id, event_date, 'CRITICA' AS severity FROM alert_licence_without_exams
