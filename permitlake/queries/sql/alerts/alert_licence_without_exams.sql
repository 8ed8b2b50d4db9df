-- Active licences without any exam.
-- uses: silver_registry, silver_exams
SELECT subject_id, event_date, 'Licencia RUNT activa pero sin ningún examen CRC registrado' AS detail
FROM silver_registry ANTI JOIN silver_exams USING (subject_id) WHERE is_active
