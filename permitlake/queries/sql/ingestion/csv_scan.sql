-- The data lines of the accepted files, with the required fields bound by name.
-- uses: file_records
WITH bound AS (
    SELECT *, map(required, list_transform(required, lambda n: cells[list_position(header, n)])) AS field
    FROM file_records
)
SELECT file_id, line_no::BIGINT AS line_no, malformed, field['subject_id'] AS subject_id,
    field['class_type'] AS class_type, field['class_hours'] AS class_hours, field['instructor'] AS instructor,
    field['exam_type'] AS exam_type, field['exam_result'] AS exam_result,
    field['licence_status'] AS licence_status, field['event_date'] AS event_date
FROM bound
