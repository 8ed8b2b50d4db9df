-- Each person's verdict, the last load that touched them and how often their tier changed.
SELECT c.*, refreshed_in_batch,
    coalesce(a.risk_tier <> b.risk_tier, false)::INT + coalesce(b.risk_tier <> c.risk_tier, false)::INT
        AS tier_changes
FROM ${stream_compliance} c
JOIN (SELECT subject_id, max(batch) AS refreshed_in_batch FROM ${usable_rows} GROUP BY ALL) USING (subject_id)
LEFT JOIN ${stream_compliance: raw_rows=raw_rows_at_mid_year} a USING (subject_id)
LEFT JOIN ${stream_compliance: raw_rows=raw_rows_at_year_end} b USING (subject_id)
