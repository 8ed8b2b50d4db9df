-- The day on which each licence first became active.
-- uses: licence_history
SELECT subject_id, min(valid_from) AS activated_on FROM licence_history WHERE licence_status = 'activa' GROUP BY ALL
