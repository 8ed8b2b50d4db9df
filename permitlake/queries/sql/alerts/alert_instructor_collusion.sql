-- Exam days on which an instructor's students mostly passed.
-- uses: student_links, silver_exams
SELECT instructor, event_date, count(DISTINCT subject_id) AS subjects, count(*) AS exams,
    count(*) FILTER (passed) AS passed_exams, avg(passed::INT) AS pass_ratio
FROM student_links JOIN silver_exams USING (subject_id) GROUP BY ALL HAVING passed_exams * 2 > exams
