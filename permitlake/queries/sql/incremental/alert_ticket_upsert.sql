-- One ticket per alert raised after any load.
WITH raised AS (
    SELECT 1 AS run_no, * FROM ${dated_alerts: raw_rows=raw_rows_at_mid_year}
    UNION ALL SELECT 2, * FROM ${dated_alerts: raw_rows=raw_rows_at_year_end}
    UNION ALL SELECT 3, * FROM ${dated_alerts}
)
SELECT concat_ws('|', alert_type, subject_id, topic || '|' || event_date) AS ticket_ref,
    arg_max(severity, run_no) AS severity, arg_max(detail, run_no) AS detail, min(run_no) AS first_run,
    max(run_no) AS last_run, max(run_no) = 3 AS is_open
FROM raised GROUP BY ALL
