-- The people whose process is complete.
-- uses: compliance_table
SELECT subject_id, greatest(last_exam_date, last_class_date) AS last_event_date, licence_status,
    is_active IS NOT NULL AS in_registry, risk_tier
FROM compliance_table WHERE process_complete
