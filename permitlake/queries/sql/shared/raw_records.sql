-- Each raw row with its own feed's fields as one list.
-- uses: raw_rows
SELECT *, CASE feed
    WHEN 'classes' THEN [subject_id, class_type, class_hours, instructor, event_date]
    WHEN 'exams' THEN [subject_id, exam_type, exam_result, event_date]
    ELSE [subject_id, licence_status, event_date] END AS fields
FROM raw_rows
