-- How the feeds overlap in people.
-- uses: compliance_table
SELECT total_hours IS NOT NULL AS in_classes, exams IS NOT NULL AS in_exams, is_active IS NOT NULL AS in_registry,
    count(*) AS subjects, count(*) FILTER (inconsistent) AS inconsistent_subjects,
    count(*) FILTER (risk_tier = 'CRITICO') AS critical_subjects
FROM compliance_table GROUP BY ALL
