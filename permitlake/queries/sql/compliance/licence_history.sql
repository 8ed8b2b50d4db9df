-- Runs of equal licence statuses as validity intervals.
-- uses: registry_updates
WITH marked AS (
    SELECT *, row_number() OVER by_day = 1 OR licence_status IS DISTINCT FROM lag(licence_status) OVER by_day AS opens
    FROM registry_updates WINDOW by_day AS (PARTITION BY subject_id ORDER BY event_date)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY subject_id ORDER BY event_date)::INTEGER AS version_no FROM marked
)
SELECT subject_id, version_no, licence_status, min(event_date) AS valid_from,
    lead(valid_from) OVER (PARTITION BY subject_id ORDER BY version_no) AS valid_to,
    valid_to IS NULL AS is_current, count(*) AS updates
FROM numbered GROUP BY subject_id, version_no, licence_status
