-- The KPIs with the tiers nested.
-- uses: quality_stage
SELECT subjects, coalesce(pct_process_complete, 0) AS pct_process_complete,
    coalesce(pct_exams_complete, 0) AS pct_exams_complete,
    coalesce(pct_training_complete, 0) AS pct_training_complete, inconsistent_subjects,
    coalesce(pct_inconsistent, 0) AS pct_inconsistent, alerts, critical_alerts,
    {bajo: risk_low, medio: risk_medium, alto: risk_high, critico: risk_critical} AS risk_distribution
FROM quality_stage
