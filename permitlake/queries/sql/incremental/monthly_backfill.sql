-- Each month's classes at the year-end close and now.
WITH stages AS (
    SELECT 'before' AS stage, event_date, class_hours FROM ${silver_classes: raw_rows=raw_rows_at_year_end}
    UNION ALL SELECT 'after', event_date, class_hours FROM ${silver_classes}
    UNION ALL SELECT 'late', event_date, NULL FROM ${usable_rows} WHERE feed = 'classes' AND batch = 3
)
SELECT date_trunc('month', event_date)::DATE AS month_start, bool_or(stage = 'late') AS rewritten,
    count(*) FILTER (stage = 'before') AS rows_before, count(*) FILTER (stage = 'after') AS rows_after,
    coalesce(sum(class_hours) FILTER (stage = 'before'), 0)::BIGINT AS hours_before,
    coalesce(sum(class_hours) FILTER (stage = 'after'), 0)::BIGINT AS hours_after
FROM stages GROUP BY ALL
