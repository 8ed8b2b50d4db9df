-- Training measures by tier.
-- uses: compliance_table, silver_classes
SELECT coalesce(c.risk_tier, 'ALL') AS risk_tier,
    count(DISTINCT subject_id) FILTER (training_complete) AS complete_subjects,
    complete_subjects / nullif(count(DISTINCT subject_id), 0) AS complete_ratio, count(row_seq) AS classes,
    coalesce(sum(class_hours), 0)::BIGINT AS total_hours, count(*) FILTER (is_practice) AS practice_classes,
    count(*) FILTER (class_type LIKE '%teoric%') AS theory_classes
FROM compliance_table c LEFT JOIN silver_classes USING (subject_id) GROUP BY ROLLUP (c.risk_tier)
