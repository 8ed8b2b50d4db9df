-- Alerts by day and severity.
-- uses: dated_alerts
SELECT coalesce(event_date::VARCHAR, 'ALL') AS alert_day, count(*) AS alerts,
    count(*) FILTER (severity = 'CRITICA') AS critical_alerts, count(*) FILTER (severity = 'ALTA') AS high_alerts,
    count(*) FILTER (severity = 'MEDIA') AS medium_alerts, count(DISTINCT subject_id) AS subjects
FROM dated_alerts GROUP BY ROLLUP (event_date)
