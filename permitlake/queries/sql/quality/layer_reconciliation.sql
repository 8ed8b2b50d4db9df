-- The fate of the raw rows by feed and month of loading.
-- uses: parsed_rows, silver_classes, silver_exams, silver_registry
WITH kept(feed, row_seq) AS (
    SELECT 'classes', row_seq FROM silver_classes
    UNION ALL SELECT 'exams', row_seq FROM silver_exams
    UNION ALL SELECT 'registry', row_seq FROM silver_registry
), fates AS (
    SELECT feed, date_trunc('month', load_date)::DATE AS load_month,
        CASE WHEN subject_id IS NULL THEN 'id' WHEN repeated THEN 'copy' WHEN event_date IS NULL THEN 'date'
            WHEN kept.row_seq IS NULL THEN 'superseded' ELSE 'kept' END AS fate
    FROM parsed_rows LEFT JOIN kept USING (feed, row_seq)
)
SELECT feed, load_month, count(*) AS raw_rows, count(*) FILTER (fate = 'id') AS invalid_id_rows,
    count(*) FILTER (fate = 'copy') AS duplicate_rows, count(*) FILTER (fate = 'date') AS bad_date_rows,
    count(*) FILTER (fate = 'superseded') AS superseded_rows, count(*) FILTER (fate = 'kept') AS silver_rows
FROM fates GROUP BY ALL
