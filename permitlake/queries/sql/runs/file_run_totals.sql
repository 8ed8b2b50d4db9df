-- A run on the delivered files: its summary without the measured duration.
WITH totals AS (
    SELECT coalesce(sum(valid_rows), 0)::BIGINT AS rows_ingested,
        coalesce(sum(error_rows), 0)::BIGINT AS rows_with_errors
    FROM ${ingest_files}
)
SELECT '1.0.0' AS run_version, * FROM totals POSITIONAL JOIN ${quality_stage: raw_rows=raw_rows_from_files}
