-- Each file's missing and extra columns.
-- uses: file_headers
SELECT file_id, accepted,
    CASE WHEN required IS NOT NULL THEN
        coalesce(array_to_string(list_filter(required, lambda n: NOT list_contains(header, n)), ','), '')
    END AS missing_columns,
    CASE WHEN required IS NOT NULL THEN
        coalesce(array_to_string(list_filter(header, lambda n: NOT list_contains(required, n)), ','), '')
    END AS extra_columns
FROM file_headers
