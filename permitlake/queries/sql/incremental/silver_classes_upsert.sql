-- The silver classes with the loads that brought them.
-- uses: silver_classes, latest_rows
SELECT row_seq, c.subject_id, class_type, c.event_date, c.class_hours, c.instructor, running_hours, first_batch,
    batch AS last_batch
FROM silver_classes c JOIN latest_rows USING (row_seq) WHERE feed = 'classes'
