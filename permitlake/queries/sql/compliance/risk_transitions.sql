-- Moves between tiers since the year-end close.
SELECT coalesce(e.risk_tier, 'NEW') AS from_tier, c.risk_tier AS to_tier, count(*) AS subjects,
    count(*) FILTER (coalesce(e.is_active, false) <> coalesce(c.is_active, false)) AS licence_changes,
    count(*) FILTER (coalesce(e.process_complete, false) <> c.process_complete) AS completion_changes
FROM ${compliance_table} c
LEFT JOIN ${compliance_table: raw_rows=raw_rows_at_year_end} e USING (subject_id)
GROUP BY ALL
