-- Every raw row with its fields cleaned, its hash, its load, and whether a later row repeats it.
-- uses: raw_records, readings
SELECT feed, file_id, row_seq, loaded_at, r.subject_id AS raw_subject_id, r.event_date AS raw_event_date,
    id.as_id AS subject_id, day.as_day AS event_date, kind.as_word AS kind, hours.as_hours AS class_hours,
    name.as_name AS instructor, result.as_word AS exam_result, status.as_word AS licence_status,
    coalesce(result.as_word IN ('aprobado', 'aprobada'), false) AS passed,
    md5(array_to_string(list_transform(fields, lambda f: coalesce(f, 'nan')), '|')) AS row_hash,
    row_number() OVER (PARTITION BY feed, file_id, fields ORDER BY loaded_at DESC, row_seq DESC) > 1 AS repeated,
    DATE '1970-01-01' + floor(epoch(loaded_at) / 86400)::INTEGER AS load_date,
    1 + (load_date >= DATE '2025-07-01')::INTEGER + (load_date >= DATE '2026-01-01')::INTEGER AS batch
FROM raw_records r
LEFT JOIN readings id ON id.raw = r.subject_id
LEFT JOIN readings AS day ON day.raw = r.event_date
LEFT JOIN readings kind ON kind.raw = coalesce(r.class_type, r.exam_type)
LEFT JOIN readings AS hours ON hours.raw = r.class_hours
LEFT JOIN readings AS name ON name.raw = r.instructor
LEFT JOIN readings result ON result.raw = r.exam_result
LEFT JOIN readings status ON status.raw = r.licence_status
