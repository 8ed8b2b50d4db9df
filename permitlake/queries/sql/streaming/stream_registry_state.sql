-- Each person's current licence and how many usable updates they have had.
-- uses: silver_registry, usable_rows
SELECT subject_id, r.row_seq, r.event_date, r.licence_status, is_active, count(*) AS updates_seen
FROM silver_registry r JOIN usable_rows USING (subject_id) WHERE feed = 'registry' GROUP BY ALL
