-- The raw rows that bronze rejects.
-- uses: parsed_rows
SELECT feed, row_seq, raw_subject_id AS subject_id, raw_event_date AS event_date, row_hash,
    if(p.subject_id IS NULL, 'ID_ciudadano inválido o nulo', 'Duplicado exacto – descartado') AS error_reason
FROM parsed_rows p WHERE p.subject_id IS NULL OR repeated
