-- Each person's verdict.
-- uses: compliance_table
SELECT subject_id, exams_complete, training_complete, is_active, inconsistent, risk_tier FROM compliance_table
