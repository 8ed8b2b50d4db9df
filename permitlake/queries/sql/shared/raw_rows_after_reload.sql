-- The raw rows with the fresh exam extract in place of the exam feed.
SELECT * FROM ${raw_rows} WHERE feed <> 'exams'
UNION ALL BY NAME SELECT 'exams' AS feed, 0 AS file_id, * FROM exam_reload
