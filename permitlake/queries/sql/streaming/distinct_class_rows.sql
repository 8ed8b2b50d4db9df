-- One copy of each class row with a valid id, without saying which.
-- uses: bronze_feeds
SELECT b.subject_id, class_type, b.class_hours, instructor, b.event_date, row_hash
FROM bronze_feeds b JOIN class_feed USING (row_seq) WHERE feed = 'classes'
