-- The silver rows with the load that took each, and person keys in order of the first load.
-- uses: raw_rows, usable_rows, silver_classes, silver_exams, silver_registry
WITH held_back AS (
    SELECT feed, arg_max(row_seq, (loaded_at, row_seq)) AS last_seq
    FROM raw_rows WHERE loaded_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' GROUP BY feed
), taken AS (
    SELECT feed, row_seq, subject_id, event_date,
        CASE WHEN batch = 1 AND row_seq != last_seq THEN 1
            WHEN batch < 3 AND feed != 'exams' THEN 2 ELSE 3 END AS load_no
    FROM usable_rows LEFT JOIN held_back USING (feed)
), people AS (
    SELECT subject_id, row_number() OVER (ORDER BY min(load_no), subject_id) AS subject_key
    FROM taken GROUP BY subject_id
), in_force AS (
    SELECT 'classes' AS feed, row_seq, instructor, running_hours AS running_total FROM silver_classes
    UNION ALL SELECT 'exams', row_seq, NULL, running_passes FROM silver_exams
    UNION ALL SELECT 'registry', row_seq, NULL, NULL FROM silver_registry
)
SELECT feed, row_seq, subject_key, subject_id, event_date, instructor, running_total, load_no
FROM in_force JOIN taken USING (feed, row_seq) JOIN people USING (subject_id)
