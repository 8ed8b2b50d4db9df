-- The bronze rows without a readable day.
-- uses: parsed_rows, readings
SELECT feed, row_seq, subject_id, raw_event_date AS event_date, if(as_word <> '', 'unreadable', 'missing') AS reason
FROM parsed_rows p LEFT JOIN readings ON raw = raw_event_date
WHERE subject_id IS NOT NULL AND NOT repeated AND p.event_date IS NULL
