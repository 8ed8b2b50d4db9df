-- The quality metrics of the silver tables.
-- uses: silver_events, unreadable_dates, exam_type_violations, required_fields
WITH overall(feed, metric, metric_value) AS (
    SELECT feed, 'rows', count(subject_id)::DOUBLE
    FROM required_fields LEFT JOIN silver_events USING (feed) GROUP BY feed
    UNION ALL SELECT feed, 'subjects', count(DISTINCT subject_id)
    FROM required_fields LEFT JOIN silver_events USING (feed) GROUP BY feed
    UNION ALL SELECT feed, 'bad_dates', count(row_seq)
    FROM required_fields LEFT JOIN unreadable_dates USING (feed) GROUP BY feed
    UNION ALL SELECT 'classes', 'pct_practice', round_even(avg(is_practice::INT * 10000), 0) / 100 FROM silver_classes
    UNION ALL SELECT 'classes', 'mean_hours', round_even(avg(class_hours::BIGINT * 100), 0) / 100 FROM silver_classes
    UNION ALL SELECT 'exams', 'pct_passed', round_even(avg(passed::INT * 10000), 0) / 100 FROM silver_exams
    UNION ALL SELECT 'exams', 'invalid_types', coalesce(sum(exams), 0) FROM exam_type_violations
    UNION ALL SELECT 'registry', 'pct_active', round_even(avg(is_active::INT * 10000), 0) / 100 FROM silver_registry
)
SELECT feed, metric, 'ALL' AS label, metric_value FROM overall
UNION ALL SELECT 'exams', 'type_rows', exam_type, count(*)
FROM silver_exams WHERE exam_type IS NOT NULL GROUP BY exam_type
UNION ALL SELECT 'registry', 'status_rows', licence_status, count(*)
FROM silver_registry WHERE licence_status IS NOT NULL GROUP BY licence_status
