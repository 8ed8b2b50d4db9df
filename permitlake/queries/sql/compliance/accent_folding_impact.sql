-- People whose completion depends on accents.
SELECT subject_id, o.exams_complete, o.training_complete, o.risk_tier, f.exams_complete AS folded_exams_complete,
    f.training_complete AS folded_training_complete, f.risk_tier AS folded_risk_tier
FROM ${compliance_table} o
JOIN ${compliance_table: usable_rows=usable_rows_without_accents} f USING (subject_id)
WHERE o.exams_complete <> f.exams_complete OR o.training_complete <> f.training_complete
