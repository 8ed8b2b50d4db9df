-- Activity by period and kind of day.
-- uses: classes_and_exams
WITH labelled AS (
    SELECT *, strftime(event_date, '%Y') AS y, y || '-Q' || quarter(event_date) AS q,
        strftime(event_date, '%Y-%m') AS m, if(isodow(event_date) >= 6, 'weekend', 'weekday') AS kind
    FROM classes_and_exams
)
SELECT coalesce(m, q, y, 'ALL') AS period_label, coalesce(kind, 'ALL') AS day_kind, count(is_practice) AS classes,
    count(*) FILTER (is_practice) AS practice_classes, coalesce(sum(class_hours), 0)::BIGINT AS total_hours,
    count(passed) AS exams, count(*) FILTER (passed) AS passed_exams, avg(passed::INT) AS pass_ratio,
    count(DISTINCT subject_id) AS subjects
FROM labelled GROUP BY ROLLUP (y, q, m), ROLLUP (kind) HAVING count(*) > 0
