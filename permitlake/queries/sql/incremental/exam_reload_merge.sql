-- The silver exams of the fresh extract, with what each needed.
-- uses: load_change_detection
WITH fresh AS (
    SELECT * EXCLUDE (row_seq) REPLACE (coalesce(exam_type, 'NONE') AS exam_type)
    FROM ${silver_exams: raw_rows=raw_rows_after_reload}
)
SELECT subject_id, exam_type, event_date, exam_result, passed, running_passes,
    CASE change_kind WHEN 'added' THEN 'inserted' WHEN 'changed' THEN 'updated' ELSE 'kept' END AS merge_action
FROM fresh LEFT JOIN load_change_detection USING (subject_id, exam_type, event_date)
