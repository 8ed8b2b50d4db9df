-- The current licences with their keys.
-- uses: silver_registry, dim_subject, dim_date
SELECT row_number() OVER (ORDER BY event_date DESC, subject_id) AS registry_key, subject_key, date_key,
    licence_status, is_active, days_since_update
FROM silver_registry JOIN dim_subject USING (subject_id) JOIN dim_date USING (event_date)
