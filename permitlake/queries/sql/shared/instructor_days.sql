-- Each instructor's classes and hours per day.
-- uses: silver_classes
SELECT instructor, event_date, count(*) AS classes, coalesce(sum(class_hours), 0)::BIGINT AS total_hours
FROM silver_classes WHERE instructor IS NOT NULL GROUP BY ALL
