-- Exams both passed and failed.
-- uses: usable_rows
SELECT subject_id, kind AS exam_type, event_date,
    'Examen ' || kind || ' con resultados contradictorios el ' || event_date AS detail
FROM usable_rows WHERE feed = 'exams' AND kind IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT passed) = 2
