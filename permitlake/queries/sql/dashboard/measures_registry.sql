-- Registry measures by licence status.
-- uses: compliance_table
SELECT if(grouping(c.licence_status) = 1, 'ALL', coalesce(c.licence_status, 'NONE')) AS licence_status,
    count(*) FILTER (inconsistent) AS inconsistent_subjects, avg(inconsistent::INT) AS inconsistent_ratio,
    count(*) FILTER (is_active) AS active_licences, avg(days_since_update) AS mean_days_since_update
FROM compliance_table c GROUP BY ROLLUP (c.licence_status)
