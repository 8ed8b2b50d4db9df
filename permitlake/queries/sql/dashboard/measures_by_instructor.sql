-- Each instructor's workload.
-- uses: silver_classes
WITH loads AS (SELECT *, count(*) OVER (PARTITION BY instructor, event_date) AS that_day FROM silver_classes)
SELECT coalesce(instructor, 'NONE') AS instructor, count(*) AS classes,
    count(*) FILTER (class_type LIKE '%teoric%') AS theory_classes, count(*) FILTER (is_practice) AS practice_classes,
    coalesce(sum(class_hours), 0)::BIGINT AS total_hours, count(DISTINCT subject_id) AS subjects,
    count(DISTINCT event_date) AS active_days, max(that_day) AS peak_daily_classes,
    first(event_date ORDER BY that_day DESC, event_date) AS peak_date
FROM loads GROUP BY ALL
