-- The alerts under each set of thresholds.
-- uses: training_spans, instructor_days
WITH policies AS (
    SELECT policy_id, coalesce(min_span_days, 3) AS min_span_days,
        coalesce(max_daily_classes, 10) AS max_daily_classes
    FROM alert_policies
)
SELECT *, (SELECT count(*) FROM training_spans WHERE span_days < min_span_days) AS fast_training_alerts,
    (SELECT count(*) FROM instructor_days WHERE classes > max_daily_classes) AS overload_alerts,
    (SELECT count(DISTINCT instructor) FROM instructor_days WHERE classes > max_daily_classes)
        AS overloaded_instructors
FROM policies
