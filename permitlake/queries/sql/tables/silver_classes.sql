-- The classes in force, with running hours.
-- uses: latest_rows
SELECT row_seq, subject_id, kind AS class_type, class_hours, instructor, event_date,
    coalesce(kind IN ('practica', 'práctica'), false) AS is_practice,
    CASE WHEN class_hours IS NOT NULL THEN
        sum(class_hours) OVER (PARTITION BY subject_id ORDER BY event_date, kind NULLS FIRST)::BIGINT
    END AS running_hours
FROM latest_rows WHERE feed = 'classes'
