-- The alerts grouped into messages.
-- uses: dated_alerts
SELECT min(alert_key) AS first_alert_key,
    CASE severity WHEN 'CRITICA' THEN 'immediate' WHEN 'ALTA' THEN 'daily' ELSE 'weekly' END AS cadence,
    if(severity = 'MEDIA', date_trunc('week', event_date)::DATE, event_date) AS period_start,
    count(*) AS alerts, count(DISTINCT subject_id) AS subjects, arg_min(detail, alert_key) AS first_detail
FROM dated_alerts GROUP BY cadence, period_start, if(severity = 'CRITICA', alert_key, 0)
