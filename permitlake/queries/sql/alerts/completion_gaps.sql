-- What each incomplete person lacks.
-- uses: compliance_table
SELECT subject_id, risk_tier,
    if(theory_classes > 0, [], ['no_theory_class']) || if(practice_classes > 0, [], ['no_practice_class'])
    || if(has_medical, [], ['no_medical_exam']) || if(has_psychological, [], ['no_psychological_exam'])
    || if(has_coordination, [], ['no_coordination_exam']) || if(failed_exams > 0, ['failed_exam'], []) AS gaps
FROM compliance_table WHERE len(gaps) > 0
