-- The hundred most urgent people of critical risk.
-- uses: compliance_table, fraud_alerts, silver_registry
WITH candidates AS (
    SELECT subject_id, count(*) FILTER (severity = 'CRITICA') AS critical_alerts,
        count(*) FILTER (severity = 'ALTA') AS high_alerts, coalesce(failed_exams, 0) AS failed_exams,
        event_date AS licence_date
    FROM compliance_table JOIN silver_registry USING (subject_id) LEFT JOIN fraud_alerts USING (subject_id)
    WHERE risk_tier = 'CRITICO' GROUP BY ALL
)
SELECT row_number() OVER (
    ORDER BY critical_alerts DESC, high_alerts DESC, failed_exams DESC, licence_date DESC, subject_id
)::INTEGER AS queue_rank, *
FROM candidates QUALIFY queue_rank <= 100
