-- How the fresh exam extract differs from the exam feed.
WITH earlier AS (
    SELECT *, coalesce(kind, 'NONE') AS exam_type FROM ${latest_rows} WHERE feed = 'exams'
), fresh AS (
    SELECT *, coalesce(kind, 'NONE') AS exam_type
    FROM ${latest_rows: raw_rows=raw_rows_after_reload} WHERE feed = 'exams'
)
SELECT subject_id, exam_type, event_date,
    CASE WHEN e.row_hash IS NULL THEN 'added' WHEN f.row_hash IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    e.row_hash AS old_hash, f.row_hash AS new_hash, coalesce(e.passed <> f.passed, false) AS outcome_changed
FROM earlier e FULL JOIN fresh f USING (subject_id, exam_type, event_date)
WHERE e.row_hash IS DISTINCT FROM f.row_hash
