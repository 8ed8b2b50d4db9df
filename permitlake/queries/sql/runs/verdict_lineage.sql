-- The newest delivered line behind each finding about a person.
WITH evidence AS (
    SELECT *, unnest([
        if(feed = 'exams' AND kind IN ('medico', 'psicologico', 'coordinacion'), kind, NULL),
        if(feed = 'exams' AND NOT passed, 'failed_exam', NULL),
        if(feed = 'classes' AND kind LIKE '%teoric%', 'theory', NULL),
        if(feed = 'classes' AND kind IN ('practica', 'práctica'), 'practice', NULL),
        if(feed = 'registry', 'licence', NULL)]) AS finding
    FROM ${latest_rows: raw_rows=raw_rows_from_files}
), cited AS (
    SELECT *, if(finding = 'licence', 1, count(*) OVER (PARTITION BY subject_id, finding)) AS evidence_rows
    FROM evidence WHERE finding IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY subject_id, finding ORDER BY event_date DESC, loaded_at DESC, file_id DESC, row_seq DESC) = 1
)
SELECT subject_id, finding, risk_tier, evidence_rows, event_date, file_id, row_seq AS line_no,
    sha256(csv_text) AS file_hash, row_hash
FROM cited JOIN feed_files USING (file_id) JOIN ${compliance_table: raw_rows=raw_rows_from_files} USING (subject_id)
