-- The exams in force, with running passes.
-- uses: latest_rows
SELECT row_seq, subject_id, kind AS exam_type, exam_result, event_date, passed,
    count(*) FILTER (passed) OVER (PARTITION BY subject_id ORDER BY event_date, kind NULLS FIRST) AS running_passes
FROM latest_rows WHERE feed = 'exams'
