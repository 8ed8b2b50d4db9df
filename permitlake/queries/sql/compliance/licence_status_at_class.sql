-- The licence status in force on each class's day.
-- uses: silver_classes, registry_updates
SELECT c.row_seq, c.subject_id, c.event_date, r.event_date AS status_date, licence_status,
    coalesce(is_active, false) AS was_active
FROM silver_classes c
LEFT JOIN registry_updates r ON r.subject_id = c.subject_id AND r.event_date <= c.event_date
QUALIFY row_number() OVER (PARTITION BY c.row_seq ORDER BY r.event_date DESC) = 1
