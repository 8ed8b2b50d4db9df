-- Each instructor's students who never failed, as a z-score against all examinees.
-- uses: student_links, exam_summary
WITH examinees AS (SELECT *, avg(all_passed::INT) OVER () AS usual FROM exam_summary)
SELECT instructor, count(*) AS examinees, count(*) FILTER (all_passed) AS never_failed,
    coalesce((avg(all_passed::INT) - usual) / nullif(sqrt(usual * (1 - usual) / count(*)), 0), 0) AS z_score,
    z_score > 3 AS is_outlier
FROM student_links JOIN examinees USING (subject_id) GROUP BY instructor, usual
