-- Volume, rejects and lateness by feed and day of loading.
-- uses: parsed_rows
SELECT feed, load_date, count(*) AS raw_rows, count(*) FILTER (subject_id IS NULL) AS invalid_id_rows,
    count(*) FILTER (event_date IS NULL) AS bad_date_rows, count(*) FILTER (load_date - event_date > 7) AS late_rows,
    count(*) FILTER (load_date < event_date) AS future_rows, max(load_date - event_date)::INTEGER AS max_delay_days
FROM parsed_rows GROUP BY ALL
