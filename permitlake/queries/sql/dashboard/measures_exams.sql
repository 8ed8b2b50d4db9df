-- Exam measures by tier.
-- uses: compliance_table
SELECT coalesce(c.risk_tier, 'ALL') AS risk_tier, count(*) FILTER (exams_complete) AS complete_subjects,
    avg(exams_complete::INT) AS complete_ratio, coalesce(sum(c.exams), 0)::BIGINT AS exams,
    coalesce(sum(c.passed_exams), 0)::BIGINT AS passed_exams, sum(c.passed_exams) / sum(c.exams) AS pass_ratio
FROM compliance_table c GROUP BY ROLLUP (c.risk_tier)
