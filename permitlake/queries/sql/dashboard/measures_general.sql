-- Completion and tiers by licence status.
-- uses: compliance_table
SELECT if(grouping(c.licence_status) = 1, 'ALL', coalesce(c.licence_status, 'NONE')) AS licence_status,
    count(*) AS subjects, count(*) FILTER (process_complete) AS complete_subjects,
    avg(process_complete::INT) AS complete_ratio,
    count(*) FILTER (risk_tier = 'CRITICO') AS risk_critical, count(*) FILTER (risk_tier = 'ALTO') AS risk_high,
    count(*) FILTER (risk_tier = 'MEDIO') AS risk_medium, count(*) FILTER (risk_tier = 'BAJO') AS risk_low
FROM compliance_table c GROUP BY ROLLUP (c.licence_status)
