-- Each person's tier, alert types and timeline.
-- uses: compliance_table, fraud_alerts, silver_classes, silver_exams, silver_registry
WITH entries(subject_id, entry) AS (
    SELECT subject_id, concat(event_date, '|class|', class_type, '|', class_hours) FROM silver_classes
    UNION ALL SELECT subject_id, concat(event_date, '|exam|', exam_type, if(passed, '|pass', '|fail'))
    FROM silver_exams
    UNION ALL SELECT subject_id, concat(event_date, '|licence|', licence_status) FROM silver_registry
), timelines AS (
    SELECT subject_id, list_sort(list(entry)) AS timeline FROM entries GROUP BY subject_id
), flagged AS (
    SELECT subject_id, list_sort(list(DISTINCT alert_type)) AS kinds FROM fraud_alerts GROUP BY subject_id
)
SELECT subject_id, risk_tier, coalesce(kinds, []) AS alert_types, timeline
FROM compliance_table JOIN timelines USING (subject_id) LEFT JOIN flagged USING (subject_id)
