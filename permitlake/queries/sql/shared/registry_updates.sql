-- Each person's last registry update of each day.
-- uses: latest_rows
SELECT subject_id, row_seq, licence_status, event_date, coalesce(licence_status = 'activa', false) AS is_active
FROM latest_rows WHERE feed = 'registry'
