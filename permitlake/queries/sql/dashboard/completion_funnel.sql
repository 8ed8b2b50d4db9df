-- The people who reached each stage.
-- uses: compliance_table
WITH stages AS (
    SELECT count(*) AS everyone, unnest(['seen', 'exams_complete', 'training_complete', 'process_complete']) AS stage,
        unnest([count(*), count(*) FILTER (exams_complete), count(*) FILTER (training_complete),
            count(*) FILTER (process_complete)]) AS subjects
    FROM compliance_table
)
SELECT stage, subjects, round_even(subjects * 10000 / nullif(everyone, 0), 0) / 100 AS pct_subjects FROM stages
