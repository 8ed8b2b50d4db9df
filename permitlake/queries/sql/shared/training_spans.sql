-- The days from each person's first class to their last.
-- uses: silver_classes
SELECT subject_id, max(event_date) AS event_date, (max(event_date) - min(event_date))::INTEGER AS span_days
FROM silver_classes GROUP BY subject_id
