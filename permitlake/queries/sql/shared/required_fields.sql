-- The text fields of each feed, in order.
SELECT * FROM (VALUES
    ('classes', ['subject_id', 'class_type', 'class_hours', 'instructor', 'event_date']),
    ('exams', ['subject_id', 'exam_type', 'exam_result', 'event_date']),
    ('registry', ['subject_id', 'licence_status', 'event_date'])
) AS feeds(feed, required)
