-- Each day compared with the days before it.
-- uses: classes_and_exams
WITH days AS (
    SELECT event_date AS d, count(is_practice) AS classes, count(passed) AS exams,
        coalesce(sum(class_hours), 0) AS hours, count(*) FILTER (passed) AS passes
    FROM classes_and_exams GROUP BY ALL
)
SELECT t.d AS event_date, t.classes, t.exams,
    sum(p.classes) FILTER (p.d >= date_trunc('month', t.d))::BIGINT AS month_to_date_classes,
    sum(p.hours) FILTER (year(p.d) = year(t.d))::BIGINT AS year_to_date_hours,
    sum(p.passes) FILTER (t.d - p.d < 30) / nullif(sum(p.exams) FILTER (t.d - p.d < 30), 0) AS pass_ratio_30_days,
    coalesce(max(p.classes) FILTER (p.d = t.d - INTERVAL 1 YEAR), 0) AS classes_year_before
FROM days t JOIN days p ON p.d BETWEEN t.d - 366 AND t.d GROUP BY t.d, t.classes, t.exams
