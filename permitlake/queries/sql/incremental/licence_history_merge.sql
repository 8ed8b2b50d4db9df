-- The licence history, with the load since which each version has stood unchanged.
WITH stages AS (
    SELECT 1 AS batch, * FROM ${licence_history: raw_rows=raw_rows_at_mid_year}
    UNION ALL SELECT 2, * FROM ${licence_history: raw_rows=raw_rows_at_year_end}
    UNION ALL SELECT 3, * FROM ${licence_history}
)
SELECT subject_id, valid_from, valid_to, licence_status, is_current,
    if(bool_or(batch = 2), min(batch), 3) AS changed_in_batch
FROM stages GROUP BY ALL HAVING max(batch) = 3
